"""Exact top-k search by inner product, with columnar branch and bound (de Vries et al., 2002).

Queries and candidates are partitioned into bounded-size blocks, and each pair of blocks forms one
shuffle group. Within a group, candidates are stored in columnar layout. Scores are accumulated one
dimension block at a time, and a candidate is pruned as soon as the upper bound on its score cannot
exceed the query's k-th best score. Each group emits only its local top k.
"""

from collections.abc import Iterator
from heapq import nsmallest
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
)

from uptake.llm.arrays import expand_ranges

QUERIES_PER_BLOCK = 16_384
CANDIDATES_PER_BLOCK = 32_768
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 128, 1024
DIMENSION_BLOCKS = 8
# Switch from a dense matrix to index arrays once at most this fraction of a tile's pairs remain.
COMPACTION_THRESHOLD = 0.05

# Squared-norm limits below which scores are exact as doubles and as longs, respectively.
EXACT_AS_DOUBLE, EXACT_AS_LONG = 2**52, 2**61
INT64_RANGE = range(-(2**63), 2**63)
OVERFLOW_MESSAGE = "the score of query %s and vector %s does not fit in 64 bits"


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize `embedding` as floor(scale * component), returning `vec_id` and `vector`.

    Rows are dropped if their id or embedding is null, or if any component is null or not finite.
    Raises an error if a scaled component overflows int64.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        in_range = (scaled >= float(INT64_RANGE.start)) & (
            scaled < float(INT64_RANGE.stop)
        )
        error_message = format_string(
            "a component of vector %s does not fit in 64 bits", "vec_id"
        )
        return when(in_range, floor(scaled)).otherwise(raise_error(error_message))

    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < inf)
    valid_df = embeddings.where(col("vec_id").isNotNull() & is_finite)
    vector = transform("embedding", quantize_component)
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs use the output schema of `quantize_embeddings`; other columns are ignored.
    Self-matches are excluded by id, and ties go to the smaller id. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the greatest vector. Block sizes do not affect the result.
    Raises an error if a score that belongs in the result overflows int64.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = max(1, ceil(candidates.count() / candidates_per_block))
    num_query_blocks = max(
        ceil(queries.count() / queries_per_block),
        ceil(parallelism / num_candidate_blocks),
    )

    def group_by_block_pair(
        rows: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        return (
            rows.groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
            .withColumn(block_col, pmod(F.hash("vec_id"), lit(num_blocks)))
            .withColumn(other_col, explode(sequence(lit(0), lit(num_other_blocks - 1))))
            .groupBy("query_block", "candidate_block")
        )

    def search_group(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        (safe_queries, large_queries), (safe_candidates, large_candidates) = map(
            _split_by_norm, (query_rows, candidate_rows)
        )
        batches = [
            np.empty((3, 0), np.int64),
            *_search_block(safe_queries, safe_candidates, k),
        ]
        top_k = pa.table(
            list(np.concatenate(batches, axis=1)), ["query_id", "vec_id", "score"]
        )
        fallback_rows = [
            *_search_arbitrary_precision(large_queries, candidate_rows, k),
            *_search_arbitrary_precision(safe_queries, large_candidates, k),
        ]
        return pa.concat_tables(
            [top_k, pa.Table.from_pylist(fallback_rows, top_k.schema)]
        )

    block_specs = ("query_block", num_query_blocks), (
        "candidate_block",
        num_candidate_blocks,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    overflow_error = raise_error(format_string(OVERFLOW_MESSAGE, "query_id", "vec_id"))
    return (
        group_by_block_pair(queries, *block_specs[0], *block_specs[1])
        .cogroup(group_by_block_pair(candidates, *block_specs[1], *block_specs[0]))
        .applyInArrow(search_group, "query_id long, vec_id long, score long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .withColumn("score", coalesce("score", overflow_error))
    )


class _ColumnarVectors:
    """Vectors stored as columnar dimension blocks, with their residual norms after each block."""

    def __init__(self, vectors: np.ndarray, dimension_blocks: list[np.ndarray]):
        self.blocks = [
            np.ascontiguousarray(vectors[:, block].T) for block in dimension_blocks
        ]
        squared_norms = np.array(
            [np.square(block, dtype=float).sum(axis=0) for block in self.blocks]
        )
        suffix_sums = [
            squared_norms[i + 1 :].sum(axis=0) for i in range(len(squared_norms))
        ]
        # Inflate the norms slightly so that rounding error never prunes a candidate.
        self.remaining = np.sqrt(suffix_sums) * (1 + 1e-9)


def _split_by_norm(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split rows into those whose pairwise scores safely fit in int64 and those with larger norms."""
    if not rows.num_rows:
        return rows, rows
    squared_norms = np.square(
        _to_padded_matrix(rows["vector"].combine_chunks()), dtype=float
    ).sum(axis=1)
    return rows.filter(squared_norms < EXACT_AS_LONG), rows.filter(
        squared_norms >= EXACT_AS_LONG
    )


def _search_arbitrary_precision(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[dict]:
    """Yield the top k matches per query using arbitrary-precision integers.

    Scores below the int64 range become null rather than raising, as other blocks may outrank them.
    """
    if not queries.num_rows or not candidates.num_rows:
        return
    candidate_ids = candidates["vec_id"].to_pylist()
    vectors = _to_padded_matrix(
        pa.concat_arrays([*queries["vector"].chunks, *candidates["vector"].chunks])
    )
    query_vectors, candidate_vectors = np.split(
        vectors.astype(object), [queries.num_rows]
    )
    for query_id, query in zip(queries["vec_id"].to_pylist(), query_vectors):
        scored_candidates = (
            pair
            for pair in zip(candidate_vectors @ query, candidate_ids)
            if pair[1] != query_id
        )
        for score, vec_id in nsmallest(
            k, scored_candidates, key=lambda pair: (-pair[0], pair[1])
        ):
            if score >= INT64_RANGE.stop:
                raise OverflowError(OVERFLOW_MESSAGE % (query_id, vec_id))
            yield dict(
                query_id=query_id,
                vec_id=vec_id,
                score=score if score in INT64_RANGE else None,
            )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield the per-query top k of a block pair as stacked query ids, candidate ids and scores."""
    if not queries.num_rows or not candidates.num_rows:
        return
    # Sort by id so that later candidates lose ties and must strictly exceed the k-th best score.
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    vectors = _to_padded_matrix(
        pa.concat_arrays([*queries["vector"].chunks, *candidates["vector"].chunks])
    )
    squares = np.square(vectors, dtype=float)
    if squares.sum(axis=1).max() < EXACT_AS_DOUBLE:
        vectors = vectors.astype(float)
    dimension_blocks = np.array_split(
        np.argsort(-squares.sum(axis=0)), DIMENSION_BLOCKS
    )
    query_vectors, candidate_vectors = np.split(vectors, [len(query_ids)])

    tiles, start = [], 0
    while start < len(candidate_ids):
        size = min(max(start, 2 * k), CANDIDATES_AT_ONCE)
        tiles.append(
            (
                candidate_ids[start : start + size],
                _ColumnarVectors(
                    candidate_vectors[start : start + size], dimension_blocks
                ),
            )
        )
        start += size
    for start in range(0, len(query_ids), QUERIES_AT_ONCE):
        batch_ids = query_ids[start : start + QUERIES_AT_ONCE]
        query_batch = _ColumnarVectors(
            query_vectors[start : start + QUERIES_AT_ONCE], dimension_blocks
        )
        top_k = np.empty((3, 0), np.int64)
        thresholds = np.full(len(batch_ids), -2 * EXACT_AS_LONG, vectors.dtype)
        for tile_ids, tile in tiles:
            query_idx, candidate_idx, scores = _find_pairs_above_threshold(
                query_batch, tile, thresholds
            )
            matches = np.stack(
                [query_idx, tile_ids[candidate_idx], scores.astype(np.int64)]
            )
            top_k = np.concatenate(
                [top_k, matches[:, matches[1] != batch_ids[query_idx]]], axis=1
            )
            top_k = top_k[:, np.lexsort((-top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
            top_k = top_k[:, ranks < k]
        yield np.stack([batch_ids[top_k[0]], top_k[1], top_k[2]])


def _find_pairs_above_threshold(
    queries: _ColumnarVectors, tile: _ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and scores of pairs above the query's threshold.

    Pairs are ordered by query index, then candidate index.
    """
    block_iter = zip(queries.blocks, tile.blocks, queries.remaining, tile.remaining)
    scores = 0
    for (
        query_block,
        candidate_block,
        query_residuals,
        candidate_residuals,
    ) in block_iter:
        scores = scores + query_block.T @ candidate_block
        active_mask = thresholds[:, None] - scores < np.outer(
            query_residuals, candidate_residuals
        )
        if np.count_nonzero(active_mask) <= COMPACTION_THRESHOLD * active_mask.size:
            break
    query_idx, candidate_idx = np.nonzero(active_mask)
    scores = scores[query_idx, candidate_idx]
    for (
        query_block,
        candidate_block,
        query_residuals,
        candidate_residuals,
    ) in block_iter:
        scores += np.einsum(
            "dp,dp->p",
            query_block.take(query_idx, axis=1),
            candidate_block.take(candidate_idx, axis=1),
        )
        active_mask = (
            thresholds[query_idx] - scores
            < query_residuals[query_idx] * candidate_residuals[candidate_idx]
        )
        query_idx = query_idx[active_mask]
        candidate_idx = candidate_idx[active_mask]
        scores = scores[active_mask]
    return query_idx, candidate_idx, scores


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to the length of the longest."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[expand_ranges(np.zeros(len(lengths), np.int64), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
