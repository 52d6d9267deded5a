"""Detect licence notices using a positional inverted index of their rarest words.

The highest-IDF words of each template are indexed with their positions. When a text contains one of
these words, its posting gives a candidate start position for the template. Only candidates backed
by enough postings are verified: the key phrases must match exactly, and most of the remaining words
must also be present.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from uptake.llm import arrays
from uptake.llm.corpus import text_bytes
from uptake.llm.license_templates import BASE_PHRASES, NOTICES

FINDINGS_SCHEMA = """
    n_words long, n_base long, first_word long, last_word long,
    base_labels string, labels string, score double
"""

# Number of leading hash bits used to prefilter words before the index lookup.
FILTER_BITS = 16


class Template(NamedTuple):
    """A tokenized licence notice with normalized IDF weights and key phrase ranges."""

    label: str
    is_base: bool
    words: list[bytes]
    shares: list[float]
    key_phrases: list[tuple[int, int]]


class LicenseIndex:
    """Inverted index of the rare words in licence templates. Its size is independent of the corpus.

    A notice matches if a text contains its key phrases and at least `min_coverage` of its weight,
    with each word at most `slack` positions from its expected position. Enough words are indexed to
    guarantee that no match is missed.
    """

    def __init__(
        self,
        base_phrases: Mapping[str, str] = BASE_PHRASES,
        notices: Sequence[tuple[str, str]] = NOTICES,
        min_coverage: float = 0.8,
        slack: int = 3,
    ):
        self.min_coverage = min_coverage
        self.slack = slack
        entries = [
            (label, True, f"{{{phrase}}}") for phrase, label in base_phrases.items()
        ]
        entries += [(label, False, text) for label, text in notices]
        doc_freq = Counter(
            word for *_, text in entries for word in set(_split_words(text))
        )
        idf = {word: log(1 + len(entries) / count) for word, count in doc_freq.items()}
        self.templates = [_build_template(*entry, idf) for entry in entries]

        postings = []
        vote_thresholds = []
        max_missing_weight = 1 - min_coverage
        for template_idx, template in enumerate(self.templates):
            indexed_weight = 0.0
            for position in np.argsort(np.negative(template.shares), kind="stable"):
                if indexed_weight < max_missing_weight + min_coverage / 2:
                    weight = template.shares[position]
                    postings.append(
                        (template.words[position], template_idx, position, weight)
                    )
                    indexed_weight += weight
            vote_thresholds.append(indexed_weight - max_missing_weight - 1e-6)
        words, *columns = zip(*postings)
        hashes = arrays.split_words(words, arrays.SPLIT_AT_PUNCTUATION).hashes()
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.needed = np.array(vote_thresholds)
        self.numbers, self.positions, self.shares = (
            np.array(c)[order] for c in columns
        )
        self.filter = np.zeros(2**FILTER_BITS, bool)
        self.filter[hashes >> np.uint64(64 - FILTER_BITS)] = True

    def findings(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield one FINDINGS_SCHEMA row per text."""
        words = arrays.split_words(texts, arrays.SPLIT_AT_PUNCTUATION)
        matches_by_text: list[list[tuple[Template, int, float]]] = [[] for _ in texts]
        for text_idx, template_idx, start in self._candidates(words):
            template, (offset, end) = (
                self.templates[template_idx],
                words.offsets[text_idx : text_idx + 2],
            )
            slack = 0 if template.is_base else self.slack
            stop = min(end, offset + max(0, start + len(template.words) + slack))
            text_words = [b""] * max(0, -start) + words.spelled(
                offset + max(0, start), stop
            )
            if (
                coverage := _compute_coverage(template, text_words, slack)
            ) >= self.min_coverage:
                matches_by_text[text_idx].append((template, start, coverage))
        for n_words, matches in zip(np.diff(words.offsets).tolist(), matches_by_text):
            base_positions = [
                start for template, start, _ in matches if template.is_base
            ]
            yield (
                n_words,
                len(base_positions),
                min(base_positions, default=None),
                max(base_positions, default=None),
                ",".join(
                    sorted(
                        {template.label for template, *_ in matches if template.is_base}
                    )
                ),
                ",".join(sorted({template.label for template, *_ in matches})),
                max((coverage for *_, coverage in matches), default=0.0),
            )

    def _candidates(self, words: arrays.Words) -> Iterator[tuple[int, int, int]]:
        """Return (text index, template index, start position) tuples with enough weighted votes."""
        hashes = words.hashes()
        prefiltered = np.flatnonzero(
            self.filter[(hashes >> np.uint64(64 - FILTER_BITS)).view(np.int64)]
        )
        first_posting = np.searchsorted(self.hashes, hashes[prefiltered])
        n_postings = (
            np.searchsorted(self.hashes, hashes[prefiltered], "right") - first_posting
        )
        hits, posting_idx = arrays.expand_ranges(first_posting, n_postings)
        # A word may be shifted right by up to `slack` positions, so vote for every possible start.
        vote_idx, shift = arrays.expand_ranges(
            np.zeros_like(hits), np.full(len(hits), self.slack + 1)
        )
        word_idx = prefiltered[hits[vote_idx]]
        posting_idx = posting_idx[vote_idx]
        text_idx = np.searchsorted(words.offsets, word_idx, "right") - 1
        start = word_idx - words.offsets[text_idx] - self.positions[posting_idx] - shift
        votes = np.stack([text_idx, self.numbers[posting_idx], start])
        order = np.lexsort(votes)
        group_starts = np.flatnonzero(
            np.any([arrays.changes(row[order]) for row in votes], axis=0)
        )
        total_weight = np.add.reduceat(self.shares[posting_idx[order]], group_starts)
        candidates = votes[:, order[group_starts]]
        return zip(*candidates[:, total_weight >= self.needed[candidates[1]]].tolist())


def scan_licenses(documents: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Return one row per input row with `doc_id` and the licences found anywhere in its text.

    Words are runs of letters, digits and non-ASCII characters, and positions are zero-based.
    `n_base` counts base phrase matches, and `first_word` and `last_word` are the start positions of
    the first and last of them. `labels` contains `base_labels` plus the labels of matched notices.
    `score` is the highest coverage of any match, or 0 if there is none.

    Null and empty texts have no words and no labels. Duplicate rows and rows with a null id are
    scanned like any other. Other columns are ignored, and no shuffle is required.
    """
    index, schema = index or LicenseIndex(), StructType.fromDDL(FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def scan(texts: pa.Array) -> pa.Array:
        groups = (index.findings(group) for _, group in arrays.iter_text_groups(texts))
        return pa.array([row for rows in groups for row in rows], arrow_type)

    return documents.select("doc_id", scan(text_bytes()).alias("found")).select(
        "doc_id", "found.*"
    )


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(arrays.SPLIT_AT_PUNCTUATION).split()


def _build_template(
    label: str, is_base: bool, text: str, idf: Mapping[bytes, float]
) -> Template:
    words, key_phrases = [], []
    for i, part in enumerate(re.split("[{}]", text)):
        start = len(words)
        words += _split_words(part)
        if i % 2:
            key_phrases.append((start, len(words)))
    total_idf = sum(idf[word] for word in words)
    return Template(
        label, is_base, words, [idf[word] / total_idf for word in words], key_phrases
    )


def _compute_coverage(template: Template, words: list[bytes], slack: int) -> float:
    """Return the matched fraction of the template's weight, or 0 if any key phrase is missing."""
    for start, end in template.key_phrases:
        if all(
            words[start + d : end + d] != template.words[start:end]
            for d in range(slack + 1)
        ):
            return 0.0
    weighted_words = enumerate(zip(template.words, template.shares))
    return 1.0 - sum(
        w for i, (word, w) in weighted_words if word not in words[i : i + slack + 1]
    )
