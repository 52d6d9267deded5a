"""Tests for compact windows against brute force, and for passage removal on synthetic cases."""

import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import make_documents, generate_text, load_sample_texts
from uptake.llm import passages, queries
from uptake.llm.arrays import mix64
from uptake.llm.compact_windows import cartesian_windows, join_windows
from uptake.llm.excerpt_index import WindowQueries, ExcerptIndex
from uptake.llm.passages import MatchConfig, remove_repeated_passages


@given(st.lists(st.integers(1, 30), max_size=30), st.integers(1, 6))
def test_each_long_subsequence_maps_to_one_window_with_matching_signature(
    tokens, min_length
):
    hashes_a = mix64(np.array(tokens, np.uint64))
    hashes_b = mix64(hashes_a)
    windows = join_windows(
        *(cartesian_windows(hashes, min_length) for hashes in (hashes_a, hashes_b)),
        min_length,
    )
    covered_ranges = [
        (start, end, signature)
        for signature, left, low, high, right in zip(*windows)
        for start in range(left, low + 1)
        for end in range(max(high, start + min_length - 1), right + 1)
    ]
    assert sorted(covered_ranges) == [
        (
            start,
            end - 1,
            *(
                mix64(hashes_a[start:end].min(keepdims=True))
                + hashes_b[start:end].min()
            ),
        )
        for start in range(len(tokens))
        for end in range(start + min_length, len(tokens) + 1)
    ]


def test_single_repeated_token_produces_few_windows():
    assert len(cartesian_windows(np.ones(100_000, np.uint64), 46).first) < 5000


def replace_every_nth_word(text, interval):
    return " ".join(
        "edit" if n % interval == interval - 1 else w
        for n, w in enumerate(text.split())
    )


PASSAGE = generate_text(0, 51)
LONG = generate_text(1, 30_000)
PASSAGE_SLICES = slice(49), slice(2, None), slice(None), slice(50)
CASES = {
    -5: None,
    0: "",
    1: f"{generate_text(2, 80)} {PASSAGE} {generate_text(3, 80)}",
    2: f"{generate_text(4, 30)}\n{PASSAGE.replace('a', 'A')}\n{generate_text(5, 200)}",
    3: f"{generate_text(6, 80)} {PASSAGE.split(' ', 2)[2]} {generate_text(7, 80)}",
    4: LONG,
    5: replace_every_nth_word(LONG, 100),
    6: replace_every_nth_word(generate_text(1, 2000), 12),
    7: "la " * 5000,
    8: "la " * 60,
    9: LONG,
    10: "too short",
    11: "too short",
    12: f"{generate_text(8, 60)} {generate_text(8, 60)}",
    **{n: f"{generate_text(n, 40)} in{n} {PASSAGE} out{n}" for n in range(100, 200)},
    **{
        n: f"{generate_text(n, 70)} {generate_text(n // 2 + 5000, 59)} end{n}"
        for n in range(1000, 1200, 2)
    },
    **{
        n: f"{generate_text(n, 9)} {replace_every_nth_word(generate_text(n // 2 + 5000, 59), 30)}"
        for n in range(1001, 1200, 2)
    },
    **{
        n: " ".join(generate_text(n // 4 + 6000, 51).split()[PASSAGE_SLICES[n % 4]])
        for n in range(2000, 2080)
    },
}


@pytest.fixture(scope="module")
def found(spark):
    documents = make_documents(spark, [*CASES.items(), (2, CASES[2]), (None, LONG)])
    result = remove_repeated_passages(documents).collect()
    assert sorted(row.doc_id for row in result) == sorted(CASES)
    return {row.doc_id: row for row in result}


@pytest.mark.parametrize("number", [-5, 0, 1, 3, 4, 6, 7, 10, 11, 12, 1000])
def test_keeps_first_occurrences_and_short_or_dissimilar_passages(found, number):
    assert (found[number].passages, found[number].kept) == ([], CASES[number] or "")


def test_removes_only_duplicate_passage_from_later_documents(found):
    assert found[2].kept == f"{generate_text(4, 30)}\n\n{generate_text(5, 200)}"
    for doc_id in range(100, 200):
        assert found[doc_id].kept == CASES[doc_id].replace(PASSAGE, "")
        assert [(p.source_id, p.similarity) for p in found[doc_id].passages] == [
            (1, 1.0)
        ]


def test_removes_duplicates_near_duplicates_and_repetitive_texts(found):
    assert [found[doc_id].kept.split() for doc_id in (5, 8, 9)] == [["edit"], [], []]
    assert 0.8 <= found[5].passages[0].similarity < 1


def test_detects_passages_near_similarity_threshold(found):
    assert sum(bool(found[doc_id].passages) for doc_id in range(1001, 1200, 2)) >= 97


def test_detects_passage_whose_signatures_first_occur_in_other_documents(found):
    for doc_id in range(2000, 2080):
        assert [p.source_id for p in found[doc_id].passages] == [doc_id - 1] * (
            doc_id % 4 == 3
        )


def generate_revisions(chain_id):
    """Generate ten versions of a synthetic passage, each revision editing one word of its parent."""
    rng = random.Random(chain_id)
    versions = [generate_text(chain_id + 7000, 60).split()]
    for revision in range(9):
        versions.append(list(rng.choice(versions[-2:])))
        versions[-1][rng.randrange(60)] = f"edit{revision}"
    return {
        10 * chain_id + revision: " ".join(words)
        for revision, words in enumerate(versions)
    }


def brute_force_near_duplicate_ids(texts):
    """Return ids of texts with a shared signature and Jaccard >= 0.8 against an earlier text."""
    shingles, signatures = {}, {}
    for doc_id, text in texts.items():
        shingles[doc_id] = set(zip(*(text.split()[offset:] for offset in range(5))))
        signatures[doc_id] = set(
            passages._band_signatures([text.encode()], MatchConfig())["key"]
        )
    return {
        later_id
        for later_id, a in shingles.items()
        for earlier_id, b in shingles.items()
        if earlier_id < later_id
        and signatures[earlier_id] & signatures[later_id]
        and len(a & b) / len(a | b) >= 0.8
    }


def test_compares_revisions_with_all_earlier_candidates_at_any_tile_size(
    spark, monkeypatch
):
    chains = [generate_revisions(chain_id) for chain_id in range(100)]
    expected = set().union(*map(brute_force_near_duplicate_ids, chains))
    documents = make_documents(
        spark, [row for chain in chains for row in chain.items()]
    )
    result = sorted(remove_repeated_passages(documents).collect())
    assert len(expected) > 890
    assert expected - {row.doc_id for row in result if row.passages} == set()
    for row in result:
        assert all(
            row.doc_id // 10 * 10 <= p.source_id < row.doc_id for p in row.passages
        )
    monkeypatch.setattr(passages, "WINDOWS_PER_TILE", 2)
    assert sorted(remove_repeated_passages(documents).collect()) == result


@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=6, max_size=20), min_size=2, max_size=6
    )
)
def test_index_has_no_false_negatives(token_lists):
    config = MatchConfig(min_words=6, shingle_words=1, similarity=0.7)
    *candidates, query = excerpts = [
        np.array(tokens, np.uint64) for tokens in token_lists
    ]
    index = ExcerptIndex(excerpts, config.min_shingles, config.similarity)
    for candidate_idx, candidate in enumerate(candidates):
        for start, end, _ in passages._find_similar_ranges(query, candidate, config):
            for first, last in (start, end - 1), (start + 2, start + 2):
                assert candidate_idx in index.partners(
                    query, first, last, len(candidates)
                )


def test_index_finds_late_candidate_among_many_sharing_short_substring():
    excerpts = np.arange(100, 100_100, dtype=np.uint64).reshape(1000, 100)
    excerpts[:, 30:70] = np.arange(40)
    excerpts[999, 75:90] = excerpts[900, 75:90]
    assert list(
        ExcerptIndex(excerpts, 46, 0.8).partners(excerpts[999], 40, 50, 999)
    ) == [900]


@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=6, max_size=20), min_size=2, max_size=6
    )
)
def test_batched_window_search_matches_pairwise_search(token_lists):
    config = MatchConfig(min_words=4, shingle_words=1, similarity=0.7)
    excerpts = [np.array(tokens, np.uint64) for tokens in token_lists] * 2
    window_queries = [
        (n, pos, pos + 1, n)
        for n, excerpt in enumerate(excerpts)
        for pos in range(len(excerpt) - 1)
    ]
    expected = {}
    for query_idx, (excerpt_idx, first, last, _) in enumerate(window_queries):
        for candidate_idx in range(
            excerpt_idx - excerpt_idx % len(token_lists), excerpt_idx
        ):
            for match in passages._find_similar_ranges(
                excerpts[excerpt_idx], excerpts[candidate_idx], config
            ):
                if match[0] <= first and last < match[1]:
                    expected.setdefault(query_idx, (query_idx, candidate_idx, *match))
    index = ExcerptIndex(
        excerpts, config.min_shingles, config.similarity, [len(token_lists)] * 2
    )
    assert sorted(
        index.earliest_matches(WindowQueries(*np.array(window_queries).T))
    ) == list(expected.values())


def test_memory_is_bounded_with_many_near_miss_candidates():
    excerpts = np.tile(np.arange(450, 560, dtype=np.uint64), (999, 1))
    excerpts[:-1, ::3] += np.uint64(1000)
    excerpts[:, 0] = np.arange(5000, 5999)
    window = dict(key=1, tile=0, start=0, first=500, last=510)
    rows = [
        dict(window, doc_id=doc_id, shingles=excerpt.tobytes(), asks=doc_id == 999)
        for doc_id, excerpt in enumerate([*excerpts, np.arange(1000, dtype=np.uint64)])
    ]
    tracemalloc.start()
    try:
        matches = [row[4:] for row in passages._search_tiles(rows, MatchConfig())]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches == [(999, 451, 560, 998, 1.0)]
    assert peak_bytes < 16 * 2**20


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_detects_duplicate_passages_in_sample_documents(spark, data_dir):
    def get_shingles(data, size):
        words = data.lower().split()
        return {b" ".join(words[n : n + size]) for n in range(len(words) - size + 1)}

    texts = {
        doc_id: text.encode() for doc_id, text in load_sample_texts(data_dir).items()
    }
    seen = set()
    for row in sorted(queries.passage_dedup(spark, data_dir).collect()):
        doc_shingles = get_shingles(texts[row.doc_id], 50)
        assert row.passages or seen.isdisjoint(doc_shingles)
        seen |= doc_shingles
        for passage in row.passages:
            shingles = get_shingles(texts[row.doc_id][passage.start : passage.end], 5)
            assert passage.source_id < row.doc_id
            assert len(
                shingles & get_shingles(texts[passage.source_id], 5)
            ) >= 0.8 * len(shingles)
