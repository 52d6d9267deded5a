"""Shuffle large numbers of small records by packing them into one row per bucket and batch.

Per-row overhead is several times the size of a dozen-byte record. Packing avoids it while moving
the same records between the same partitions, and a task receives each bucket as a few arrays. The
number of buckets scales with the data, so bucket size stays bounded.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from uptake.llm.arrays import changes, is_duplicated, mix64, iter_text_groups

RECORDS_PER_BUCKET = 500_000
MIN_BUCKETS = 1024

Records = Mapping[str, np.ndarray]


def shuffle_records(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, Records]]],
    layout: Mapping[str, type],
    expected_records: float,
    reduce_fn: Callable[[Records], Records],
    schema: str,
) -> DataFrame:
    """Map batches to records, hash-partition them by shuffle key, and reduce each bucket.

    `map_fn` yields uint64 shuffle keys along with records that have the fields and types in
    `layout`. `reduce_fn` receives a bucket's records in no particular order and returns the
    columns of `schema`.
    """
    num_buckets = max(MIN_BUCKETS, ceil(expected_records / RECORDS_PER_BUCKET))

    def pack_records(shuffle_keys: np.ndarray, records: Records) -> pa.RecordBatch:
        bucket_ids = (mix64(shuffle_keys) % np.uint64(num_buckets)).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        bucket_starts = np.flatnonzero(changes(bucket_ids[order]))
        columns = {"bucket": bucket_ids[order[bucket_starts]].astype(np.int64)}
        for name, dtype in layout.items():
            values = records[name].astype(dtype, copy=False)[order]
            offsets = np.append(bucket_starts, len(order)) * values.itemsize
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
            packed = pa.Array.from_buffers(
                pa.large_binary(), len(bucket_starts), buffers
            )
            columns[name] = packed.cast(pa.binary())
        return pa.record_batch(columns)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_records(*emitted)
            for batch in batches
            if batch.num_rows
            for emitted in map_fn(batch)
        )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        buffers = {name: b"".join(bucket[name].to_pylist()) for name in layout}
        return pa.table(
            reduce_fn(
                {n: np.frombuffer(buffers[n], dtype) for n, dtype in layout.items()}
            )
        )

    packed_schema = ", ".join(["bucket long", *(f"`{name}` binary" for name in layout)])
    return (
        df.mapInArrow(map_batches, packed_schema)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, schema)
    )


def find_duplicate_keys(
    documents: DataFrame,
    extract_fn: Callable[..., Records],
    fields: Sequence[str],
    expected_records: float,
) -> DataFrame:
    """Return `doc_id` and the int `fields` of every extracted record with a duplicate key.

    `extract_fn` maps a group of texts to records with a uint64 `key`, the `text` index and the
    fields. If `documents` has a `stretches` column, it is passed as a second argument.
    """
    columns = ["doc_id", *fields]
    return _shuffle_by_key(
        documents,
        extract_fn,
        fields,
        expected_records,
        lambda records: {name: records[name] for name in columns},
        _build_schema(["doc_id"], fields),
    )


def pair_with_first_occurrence(
    documents: DataFrame,
    extract_fn: Callable[..., Records],
    fields: Sequence[str],
    expected_records: float,
    aggregate_fn: Callable[[Records], Records],
    schema: str,
) -> DataFrame:
    """Pair each later occurrence of a key with its first occurrence.

    See `find_duplicate_keys` for `extract_fn`. `aggregate_fn` receives all pairs for a batch of
    documents, as `doc_id`, the fields and their `source_`-prefixed counterparts, and returns the
    columns of `schema`. Pairs are regrouped by input batch so that the first occurrence found in a
    key's bucket can be propagated to the batch's salted records.
    """
    columns = ["doc_id", *fields]
    source_cols = [f"source_{name}" for name in columns]

    def add_first_occurrence(records: Records, sort_cols: list[str]) -> Records:
        order = np.lexsort([records[name] for name in reversed(["key", *sort_cols])])
        is_new_key = changes(records["key"][order])
        first_idx = order[is_new_key][np.cumsum(is_new_key) - 1]
        ordered = {
            name: records[name][order]
            for name in ["batch", "key", *columns]
            if name in records
        }
        return ordered | {
            source: records[name][first_idx]
            for source, name in zip(source_cols, sort_cols)
        }

    def aggregate_batch(batch: pa.Table) -> pa.Table:
        pairs = add_first_occurrence(
            {n: batch[n].to_numpy() for n in ["key", *columns, *source_cols]},
            source_cols,
        )
        is_later = np.any(
            [
                pairs[name] != pairs[source]
                for name, source in zip(columns, source_cols)
            ],
            0,
        )
        return pa.table(
            aggregate_fn({name: values[is_later] for name, values in pairs.items()})
        )

    record_schema = _build_schema(["batch", "key", "doc_id"], fields)
    source_schema = _build_schema(source_cols[:1], source_cols[1:])
    pairs_df = _shuffle_by_key(
        documents,
        extract_fn,
        fields,
        expected_records,
        lambda r: add_first_occurrence(r, columns),
        f"{record_schema}, {source_schema}",
    )
    return pairs_df.groupBy("batch").applyInArrow(aggregate_batch, schema)


def _shuffle_by_key(
    documents: DataFrame,
    extract_fn: Callable[..., Records],
    fields: Sequence[str],
    expected_records: float,
    reduce_fn: Callable[[Records], Records],
    schema: str,
) -> DataFrame:
    """Shuffle records by key and reduce those with duplicate keys, tagged by `doc_id` and `batch`.

    A key that repeats within a batch is already a known duplicate. Only its first record in the
    batch goes to the key's bucket. The rest are salted to spread them evenly and avoid hot-key skew.
    """
    location_dtypes = {"doc_id": np.int64, **dict.fromkeys(fields, np.int32)}

    def emit_records(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Records]]:
        doc_ids, parts = batch["doc_id"].to_numpy(), []
        for rows, group in iter_text_groups(batch["text"]):
            extracted = extract_fn(
                group, *(column[rows] for column in batch.columns[2:])
            )
            parts.append({**extracted, "doc_id": doc_ids[rows][extracted["text"]]})
        records = {
            n: np.concatenate([part[n] for part in parts])
            for n in ["key", *location_dtypes]
        }
        shuffle_keys = records["key"].copy()
        is_batch_duplicate = is_duplicated(records["key"])
        order = np.flatnonzero(is_batch_duplicate)
        order = order[
            np.lexsort([values[order] for values in reversed(records.values())])
        ]
        salted_idx = order[~changes(shuffle_keys[order])]
        shuffle_keys[salted_idx] += mix64((salted_idx + doc_ids[0]).view(np.uint64))
        yield shuffle_keys, {
            **records,
            "proven": is_batch_duplicate,
            "batch": np.full(len(shuffle_keys), doc_ids[0]),
        }

    def reduce_duplicates(records: Records) -> Records:
        duplicate_mask = records["proven"] | is_duplicated(records["key"])
        return reduce_fn(
            {name: values[duplicate_mask] for name, values in records.items()}
        )

    layout = {"batch": np.int64, "key": np.int64, **location_dtypes, "proven": np.bool_}
    # Shuffle keys depend on a batch's rows, so a retried task must see them in the same order.
    input_cols = [
        name for name in ("doc_id", "text", "stretches") if name in documents.columns
    ]
    sorted_df = documents.select(*input_cols).sortWithinPartitions("doc_id")
    return shuffle_records(
        sorted_df, emit_records, layout, expected_records, reduce_duplicates, schema
    )


def _build_schema(long_cols: Sequence[str], int_cols: Sequence[str]) -> str:
    return ", ".join(
        [
            *(f"`{name}` long" for name in long_cols),
            *(f"`{name}` int" for name in int_cols),
        ]
    )
