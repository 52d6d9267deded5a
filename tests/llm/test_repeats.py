"""Tests for suffix-array deduplication, using a brute-force sliding window as the reference."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import make_documents, generate_text, load_sample_texts
from tests.support import collect_rows
from uptake.llm import queries
from uptake.llm.repeats import remove_duplicate_substrings
from uptake.llm.suffix_array import suffix_array


@given(
    st.binary() | st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff"])).map(b"".join)
)
def test_suffix_array_matches_naive_sort(data):
    assert suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def reference_remove_repeats(texts, length):
    """Yield each document's id, size in bytes, removed spans and remaining bytes."""
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) not in seen:
                seen.add(window)
            elif spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = start + length
            else:
                spans.append({"start": start, "end": start + length})
        retained_ranges = zip(
            [0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), None]
        )
        yield doc_id, len(data), spans, b"".join(
            data[start:end] for start, end in retained_ranges
        )


@pytest.mark.parametrize(("length", "segments_per_anchor"), [(100, 1), (12, 3)])
def test_matches_reference_on_edge_cases_and_skewed_anchors(
    spark, length, segments_per_anchor
):
    rng = random.Random(length)
    passage = "".join(random.Random(0).choices("abcdefgh", k=130))
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 700,
        "ab" * 300,
        "é" * 49 + "x",
        passage[:100],
    ]
    texts += [
        passage[:99] + "!",
        passage[:60],
        passage[60:],
        generate_text(1, 25_000),
        generate_text(1, 24_000),
    ]
    texts += [
        generate_text(n, 9) + passage[rng.randrange(60) :] + generate_text(-n, 3)
        for n in range(2, 60)
    ]
    texts += [f"x{'-' * 200_000}y{'abc' * 900}z{'abc' * 30}", passage[:40] * 400]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(5)] + texts[4:9]
    texts_by_id = dict(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
    first_id = next(iter(texts_by_id))
    texts_by_id[first_id] = "z" * 150
    rows = [
        *texts_by_id.items(),
        *list(texts_by_id.items())[:9],
        (first_id, passage),
        (None, passage),
    ]
    result = remove_duplicate_substrings(
        make_documents(spark, rows), length, segments_per_anchor
    )
    assert sorted(map(tuple, map(dict.values, result.toArrow().to_pylist()))) == list(
        reference_remove_repeats(texts_by_id, length)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []


def test_matches_reference_on_sample_documents(spark, data_dir):
    assert collect_rows(queries.suffix_array_dedup(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_remove_repeats(
            load_sample_texts(data_dir), 100
        )
    ]
