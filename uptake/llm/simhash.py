"""Near-duplicate detection with SimHash and a meet-in-the-middle search of Hamming balls.

Two fingerprints are within a given radius if and only if their half-radius balls intersect. Each
distinct fingerprint emits the variants in its half-radius ball, the variants are shuffled, and
colliding fingerprints are verified and linked. Only a bounded number of fingerprints can emit the
same variant, so there are no hot keys, however many duplicates or near-duplicates a text has.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    isnull,
    struct,
    xxhash64,
)

from uptake.llm.arrays import changes, is_duplicated
from uptake.llm.buckets import Records, shuffle_records
from uptake.llm.components import find_component_roots
from uptake.llm.corpus import stored, text_bytes
from uptake.operators.distribution import join_lookup

BITS, SEED = 64, 42
SHINGLE_BATCH_SIZE = 2**16 - 1
VARIANT_BATCH_SIZE = 2**22


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of bytes as a signed long, by strict majority of shingle XXH64 bits.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with too few words forms
    a single shingle, and a text with no words has fingerprint zero.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        size = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), "<i8")
        )

    return simhash(text)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return edges (`a`, `b`) connecting distinct `fingerprint` values within `max_distance` bits.

    An odd radius gives an inner ball of half the radius, rounded down, and an outer shell one bit
    further out. In any pair, one fingerprint has most of the differing bits set, so the shell only
    needs variants that clear bits. For each variant, a fingerprint whose inner ball contains it is
    within range of all others that emit it and is linked to each. This gives the same connected
    components as linking all pairs. The result may contain duplicate edges.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flips = [
        bits
        for count in range(outer_radius + 1)
        for bits in combinations(range(BITS), count)
    ]
    masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64)
    n_inner = sum(comb(BITS, count) for count in range(inner_radius + 1))
    required_bits = np.where(np.arange(len(masks)) < n_inner, np.uint64(0), masks)

    def generate_variants(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, Records]]:
        values = batch["fingerprint"].to_numpy().view(np.uint64)
        step = max(1, VARIANT_BATCH_SIZE // len(masks))
        for start in range(0, len(values), step):
            centres = values[start : start + step]
            centre_idx, mask_idx = np.nonzero(~centres[:, None] & required_bits == 0)
            variants = centres[centre_idx] ^ masks[mask_idx]
            yield variants, {"variant": variants, "mask": mask_idx}

    def link_collisions(records: Records) -> Records:
        colliding = np.flatnonzero(is_duplicated(records["variant"]))
        colliding = colliding[
            np.lexsort((records["mask"][colliding], records["variant"][colliding]))
        ]
        variants = records["variant"][colliding]
        mask_idx = records["mask"][colliding]
        nearest = np.maximum.accumulate(
            np.where(changes(variants), np.arange(len(colliding)), 0)
        )
        centres = variants ^ masks[mask_idx]
        distance = np.bitwise_count(centres ^ centres[nearest])
        is_match = (
            (mask_idx[nearest] < n_inner) & (distance > 0) & (distance <= max_distance)
        )
        return {
            "a": centres[is_match].view(np.int64),
            "b": centres[nearest[is_match]].view(np.int64),
        }

    dtypes = {"variant": np.uint64, "mask": np.min_scalar_type(len(masks)).type}
    expected_records = fingerprints.count() * (
        n_inner + (len(masks) - n_inner) / 2**outer_radius
    )
    centres = fingerprints.select("fingerprint")
    return shuffle_records(
        centres,
        generate_variants,
        dtypes,
        expected_records,
        link_collisions,
        "a long, b long",
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    `component_id` is the smallest id reachable through fingerprints that differ in at most
    `max_distance` bits. Null and blank texts have fingerprint zero and are linked like any other;
    texts are never truncated. Duplicate rows are preserved. A row with a null id can connect other
    rows but does not supply a component id. Columns other than `doc_id` and `text` are ignored.
    """
    fingerprints, components = _assign_components(
        documents, shingle_words, max_distance
    )
    groups = join_lookup(
        components.drop("first"),
        _select_representatives(components),
        "root",
        "fingerprint",
    ).drop("root")
    return join_lookup(fingerprints, groups, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row with the smallest id from each near-duplicate group, with all columns.

    Duplicate rows and group members are aggregated map-side before the join, so each side has one
    row per join key regardless of group size.
    """
    _, components = _assign_components(documents, shingle_words, max_distance)
    # Use a string join key: a struct would be cast for the join, shuffling the texts a second time.
    join_key = concat_ws(":", "first.content", "first.doc_id").alias("key")
    representative_keys = stored(
        _select_representatives(components).select(join_key), "first-rows"
    )
    keyed = documents.select(_row_sort_key().alias("first"), struct("*").alias("row"))
    distinct = keyed.select(join_key, "row").dropDuplicates(["key"])
    return distinct.join(representative_keys, "key", "left_semi").select("row.*")


def _row_sort_key() -> Column:
    """Build a sort key that orders rows by id, nulls last, and breaks ties by text hash."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_bytes()).alias("content"),
    )


def _select_representatives(components: DataFrame) -> DataFrame:
    """Return the smallest row sort key (`first`) for each component `root`."""
    return components.groupBy("root").agg(F.min("first").alias("first"))


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each distinct one's `first` row key and component `root`."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingles need a word at least, and the distance cannot be negative"
        )
    fingerprint_col = fingerprint(text_bytes(), shingle_words).alias("fingerprint")
    fingerprints = stored(
        documents.select("doc_id", _row_sort_key().alias("first"), fingerprint_col),
        "fingerprints",
    )
    min_row_key = F.min("first").alias("first")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(min_row_key), "distinct-fingerprints"
    )
    roots = find_component_roots(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "root")
    components = distinct.join(roots, "fingerprint", "left")
    components = stored(
        components.withColumn("root", coalesce("root", "fingerprint")), "roots"
    )
    return fingerprints.drop("first"), components
