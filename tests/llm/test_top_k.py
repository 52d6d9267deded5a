"""Tests for branch-and-bound top-k search, using brute-force scoring as the reference."""

import math
import random
from operator import mul

import pytest

from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import assert_same_table, physical_plan, collect_rows, table
from uptake.llm import corpus, queries
from uptake.llm.top_k import quantize_embeddings, top_inner_products


def make_quantized_embeddings(spark, rows):
    return quantize_embeddings(
        with_conflicting_columns(table(spark, corpus.SCHEMAS["embeddings"], rows)),
        scale=2,
    )


def reference_top_k(rows, k):
    vectors = {vec_id: [math.floor(2 * x) for x in vector] for vec_id, vector in rows}
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 20 == 0):
        scores = (
            (-sum(map(mul, vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
        )
        neighbors = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(neighbors, 1)
        )


@pytest.mark.parametrize(
    ("magnitude", "block"), [(1, 10_000), (1, 150), (2.0**26, 10_000)]
)
def test_handles_ties_duplicates_and_large_scores_at_any_block_size(
    spark, magnitude, block
):
    rng = random.Random(block)
    values = [-magnitude, -0.25, 0, 0, 0.5, magnitude]
    rows = [
        (n, rng.choices(values, k=20) if n % 3 else [0.5] * 20)
        for n in range(-300, 300)
    ]
    vectors = make_quantized_embeddings(spark, rows)
    result = top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, 7, 10, block)
    assert collect_rows(result) == list(reference_top_k(rows, 7))
    assert "Join" not in physical_plan(result)


def test_matches_reference_on_edge_case_rows(spark):
    valid_rows = [
        (0, [1, -1]),
        (1, [2]),
        (2, []),
        (3, [-1, 1, 5]),
        (3, [-1, 1, 5]),
        (20, [0, 0]),
    ]
    invalid_rows = [
        (40, None),
        (4, [1, None]),
        (5, [math.nan]),
        (60, [-math.inf]),
        (7, [math.inf]),
    ]
    vectors = make_quantized_embeddings(
        spark, [*valid_rows, *invalid_rows, (None, [1])]
    )
    result = top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, 20)
    assert collect_rows(result) == list(reference_top_k(valid_rows, 20))
    assert (
        top_inner_products(
            make_quantized_embeddings(spark, []),
            make_quantized_embeddings(spark, []),
            1,
        ).collect()
        == []
    )


@pytest.mark.parametrize("block", [1, 100])
def test_supports_large_norm_vectors_as_queries_and_candidates(spark, block):
    rows = [(0, [2.0**40, 0.5]), (1, [3, 2.0**45]), (2, [2.0**20, 1.5]), (20, [1, 1])]
    rows += [(3, [-(2.0**50)]), (4, [])]
    vectors = make_quantized_embeddings(spark, rows)
    result = top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, 4, 10, block)
    assert collect_rows(result) == list(reference_top_k(rows, 4))


@pytest.mark.parametrize("component", [3e38, 2.0**40, -(2.0**40)])
def test_raises_on_int64_overflow(spark, component):
    vectors = make_quantized_embeddings(spark, [(0, [2.0**40]), (7, [component])])
    with pytest.raises(Exception, match="vector 7 does not fit in 64 bits"):
        top_inner_products(vectors.where("vec_id = 0"), vectors, 1).collect()


def test_matches_reference_sql_on_sample_embeddings(spark, data_dir):
    result = queries.nearest_embeddings(spark, data_dir).toArrow()
    assert_same_table(result, run_reference_sql(data_dir, "nearest_embeddings"))
