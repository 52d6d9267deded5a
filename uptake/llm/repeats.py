"""Exact substring deduplication across a corpus, using a sharded suffix array.

A *window* is a byte string of the given length, and its *anchor* (minimizer) is its short substring
with the smallest hash. Equal windows have equal anchors, so suffixes are sharded by anchor and each
shard is sorted independently. Consecutive windows that share an anchor form a *segment*:

1. Shuffle only the anchor hashes, to filter out segments whose anchor is unique.
2. Deduplicate segments, keeping the earliest. Anchors that still have many segments are extended,
   up to the whole window, so that shards stay small however repetitive the corpus is.
3. Find each window's first occurrence in its shard's suffix array, where equal ones are adjacent.
4. Remove from each document the windows from step 1 that are not first occurrences.

Anchor hashes only control partitioning; windows are compared byte for byte. Later copies of a whole
text, identified by SHA-256, cannot contain a first occurrence and skip steps 1 to 3.
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from uptake.llm import arrays
from uptake.llm.buckets import Records, find_duplicate_keys
from uptake.llm.corpus import stored, get_texts_with_original_ids
from uptake.llm.suffix_array import suffix_array
from uptake.operators.distribution import join_lookup

SEGMENTS_PER_ANCHOR = 128
SEGMENTS_PER_ARRAY = 256
WINDOW_BATCH_SIZE = 2**15
NO_ANCHOR_OFFSET = -1

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 100,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that has an earlier occurrence.

    Occurrences are ordered by document id, then by offset; substrings never span documents. Returns
    one row per `doc_id`, with `n_bytes`, the maximal removed `spans` and the `kept` bytes, which
    may have been split inside a multi-byte character. `segments_per_anchor` limits the shard size
    and does not affect the result.

    Null texts are treated as empty, and texts are never truncated. Rows with a null id are dropped;
    for duplicate ids, the greatest text is used. Other columns are ignored.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    anchor_size = max(8, length // 24 * 8)
    num_offsets = length - anchor_size + 1
    texts, total_bytes = get_texts_with_original_ids(documents)
    originals = texts.where("original_id IS NULL")

    find_segments = partial(_extract_segments, length=length, anchor_size=anchor_size)
    fields = ("start", "windows", "lead")
    candidates = find_duplicate_keys(
        originals, find_segments, fields, 2 * total_bytes / num_offsets
    )
    segments = (
        candidates.groupBy("doc_id")
        .agg(sort_array(collect_list(struct(*fields))).alias("marks"))
        .join(originals, "doc_id")
        .select(
            "doc_id",
            inline(
                transform("marks", lambda segment: _with_segment_bytes(segment, length))
            ),
        )
    )
    segments = stored(segments, "segments")
    first_occurrences = (
        _shard_segments(
            segments.where(col("lead") != NO_ANCHOR_OFFSET),
            length,
            num_offsets,
            segments_per_anchor,
        )
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_find_first_occurrences, length=length),
            "doc_id long, start int, windows int",
        )
    )

    run = struct("start", "windows", "weight")
    runs = (
        segments.select(*first_occurrences.columns, lit(1).alias("weight"))
        .unionByName(first_occurrences.withColumn("weight", lit(-1)))
        .groupBy("doc_id")
        .agg(collect_list(run).alias("runs"))
    )
    return texts.join(runs, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_windows, length=length),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _substring_hashes(data: bytes, size: int) -> np.ndarray:
    """Hash the `size`-byte substring at each position. `size` must be at least 8."""
    hashes = arrays.mix64(arrays.sliding_uint64_view(data))
    covered = 8
    while covered < size:
        step = min(covered, size - covered)
        hashes = hashes[:-step] * (arrays.GOLDEN + np.uint64(covered)) + hashes[step:]
        covered += step
    return hashes


def _extract_segments(texts: list[bytes], length: int, anchor_size: int) -> Records:
    """Split texts into segments. `lead` is the anchor's offset in a segment's first window."""
    data = b"".join([*texts, bytes(length)])
    offsets = arrays.sizes_to_offsets([len(t) for t in texts])
    segments = []
    for base in range(0, len(data) - length + 1, WINDOW_BATCH_SIZE):
        hashes = _substring_hashes(
            data[base : base + WINDOW_BATCH_SIZE + length - 1], anchor_size
        )
        # Pack the position into the low 32 bits so that hash ties go to the leftmost anchor.
        ranks = hashes & ~arrays.LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        run_starts, min_ranks = arrays.sliding_minima(ranks, length - anchor_size + 1)
        anchors = (min_ranks & arrays.LOW_32_BITS_MASK).view(np.int64)
        segments.append((run_starts + base, anchors + base, hashes[anchors]))
    run_starts, anchors, keys = map(np.concatenate, zip(*segments))
    is_new_anchor = arrays.changes(anchors)
    run_starts = run_starts[is_new_anchor]
    anchors = anchors[is_new_anchor]
    keys = keys[is_new_anchor]

    text_idx = np.searchsorted(offsets[:-1], anchors, "right") - 1
    starts = np.maximum(run_starts, offsets[text_idx])
    ends = np.minimum(
        np.append(run_starts[1:], len(data)), offsets[text_idx + 1] - length + 1
    )
    segments = dict(
        key=keys,
        text=text_idx,
        start=starts,
        windows=ends - starts,
        lead=anchors - starts,
    )
    segments = _collapse_repeated_segments(
        data, {name: v[ends > starts] for name, v in segments.items()}, length
    )
    return segments | {"start": segments["start"] - offsets[segments["text"]]}


def _collapse_repeated_segments(
    data: bytes, segments: dict[str, np.ndarray], length: int
) -> dict:
    """Collapse each long run of identical segments into one segment with no anchor offset.

    A text with a short period would otherwise produce a segment every few bytes.
    """
    starts = segments["start"]
    window_counts = segments["windows"]
    anchor_offsets = segments["lead"]
    is_run_start = np.any(
        [arrays.changes(segments[name]) for name in ("key", "text", "windows")], 0
    )
    run_bounds = np.append(np.flatnonzero(is_run_start), len(starts))
    keep = np.ones(len(starts), bool)
    for run in np.flatnonzero(np.diff(run_bounds) > 2 * length):
        # The last windows of a run extend past the periodic region.
        first = run_bounds[run] + 1
        end = run_bounds[run + 1] - length
        low = starts[first]
        high = starts[end] + length - 1
        period = window_counts[first]
        if data[low:high] == data[low - period : high - period]:
            window_counts[first], anchor_offsets[first], keep[first + 1 : end] = (
                starts[end] - low,
                NO_ANCHOR_OFFSET,
                False,
            )
    return {name: values[keep] for name, values in segments.items()}


def _with_segment_bytes(segment: Column, length: int) -> Column:
    data = substring(col("text"), segment["start"] + 1, segment["windows"] + length - 1)
    return segment.withField("data", data)


def _shard_segments(
    segments: DataFrame, length: int, num_offsets: int, max_segments: int
) -> DataFrame:
    """Keep the earliest copy of each segment and assign a `shard` key shared by equal windows.

    Windows are bucketed by anchor offset, `step` offsets per bucket. The shard key hashes the
    anchor and the surrounding bytes common to the bucket. Oversized shards are split again using
    narrower buckets.
    """
    finished_parts = []
    for step in (num_offsets, isqrt(num_offsets), 1):
        offset = col("lead")
        last_offset = col("lead") - F.length("data") + length
        bucket_min = explode(
            sequence(last_offset - last_offset % step, offset, lit(step))
        )
        bucket_max = least(col("lowest") + step - 1, lit(num_offsets - 1))
        first = least(offset, bucket_max)
        last = greatest(last_offset, "lowest")
        common_size = length - bucket_max + col("lowest")
        common_bytes = substring("data", offset - col("lowest") + 1, common_size)
        distinct = (
            segments.withColumn("lowest", bucket_min)
            .select(
                xxhash64(common_bytes).alias("shard"),
                first.alias("lead"),
                substring("data", offset - first + 1, first - last + length).alias(
                    "data"
                ),
                struct("doc_id", (col("start") + offset - first).alias("start")).alias(
                    "place"
                ),
            )
            .groupBy("shard", "lead", "data")
            .agg(F.min("place").alias("place"))
            .select("shard", "lead", "data", "place.*")
        )
        if step == 1:
            break
        distinct = stored(distinct, "distinct-segments")
        oversized_shards = (
            distinct.groupBy("shard").count().where(col("count") > max_segments)
        )
        with_counts = join_lookup(
            distinct, stored(oversized_shards, "crowded-shards"), "shard", "data"
        )
        finished_parts.append(with_counts.where("count IS NULL").drop("count"))
        segments = with_counts.where("count IS NOT NULL")
    for part in finished_parts:
        distinct = distinct.unionByName(part)
    return distinct.drop("lead")


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows from segments sorted by shard."""
    for batch in _align_batches_to_shards(batches):
        shard_starts = np.flatnonzero(arrays.changes(batch["shard"].to_numpy()))
        chunk_starts = shard_starts[arrays.changes(shard_starts // SEGMENTS_PER_ARRAY)]
        for start, end in zip(chunk_starts, [*chunk_starts[1:], batch.num_rows]):
            yield _find_first_occurrences_in_batch(
                batch.slice(start, end - start), length
            )


def _align_batches_to_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no shard is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        shards = batch["shard"].to_numpy()
        last_shard_start = np.searchsorted(shards, shards[-1])
        pending = [batch.slice(last_shard_start)]
        yield batch.slice(0, last_shard_start)
    yield from pending


def _find_first_occurrences_in_batch(
    segments: pa.RecordBatch, length: int
) -> pa.RecordBatch:
    """Return the runs of first-occurrence windows in a batch of complete shards."""
    chunks = segments["data"].to_pylist()
    data = b"".join(chunks)
    offsets = arrays.sizes_to_offsets([len(chunk) for chunk in chunks])
    segment_idx, windows = arrays.expand_ranges(
        offsets[:-1], np.diff(offsets) - length + 1
    )
    doc_ids = segments["doc_id"].to_numpy()[segment_idx]
    starts = windows + (segments["start"].to_numpy() - offsets[:-1])[segment_idx]

    # A window with a unique hash is a first occurrence and does not need sorting.
    is_first = ~arrays.is_duplicated(_substring_hashes(data, length)[windows])
    candidates = np.flatnonzero(~is_first)
    if candidates.size:
        order, is_group_start = _sort_windows(data, windows[candidates], length)
        candidates = candidates[order]
        by_position = np.lexsort(
            (starts[candidates], doc_ids[candidates], np.cumsum(is_group_start))
        )
        is_first[candidates[by_position[is_group_start]]] = True

    run_starts, run_ends = arrays.merge_ranges(windows[is_first], windows[is_first] + 1)
    window_idx = np.searchsorted(windows, run_starts)
    columns = [
        doc_ids[window_idx],
        starts[window_idx].astype(np.int32),
        (run_ends - run_starts).astype(np.int32),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "windows"])


def _sort_windows(
    data: bytes, windows: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array order of windows and a mask of where each run of equal ones starts."""
    starts, ends = arrays.merge_ranges(windows, windows + length)
    _, positions = arrays.expand_ranges(starts, ends - starts)
    text = np.frombuffer(data, np.uint8)[positions]
    window_at = np.full(len(text), -1)
    window_at[np.searchsorted(positions, windows)] = np.arange(len(windows))
    suffixes = suffix_array(text.tobytes())
    suffixes = suffixes[window_at[suffixes] >= 0]
    prefixes = sliding_window_view(text, length)[suffixes]
    return window_at[suffixes], np.append(
        True, (prefixes[1:] != prefixes[:-1]).any(axis=1)
    )


def _remove_duplicate_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Remove each text's duplicate windows, i.e. those whose runs have a positive total weight."""
    for batch in batches:
        starts, window_counts, weights = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        offsets = arrays.sizes_to_offsets(
            batch["runs"].value_lengths().fill_null(0).to_numpy()
        )
        is_duplicate = batch["original_id"].is_valid().to_pylist()
        texts = batch["text"].to_pylist()
        spans = []
        deduplicated = []
        for row, text in enumerate(texts):
            runs = slice(offsets[row], offsets[row + 1])
            removed = ((), ())
            if is_duplicate[row] and len(text) >= length:
                removed = (0,), (len(text),)
            elif runs.stop > runs.start:
                bounds = np.concatenate(
                    [starts[runs], starts[runs] + window_counts[runs]]
                )
                order = np.argsort(bounds)
                bounds = bounds[order]
                coverage = np.append(weights[runs], -weights[runs])[order].cumsum()
                repeated = np.flatnonzero(
                    (coverage[:-1] > 0) & (bounds[1:] > bounds[:-1])
                )
                removed = arrays.merge_ranges(
                    bounds[repeated], bounds[repeated + 1] + length - 1
                )
            spans.append(list(zip(*removed)))
            deduplicated.append(arrays.remove_ranges(text, *removed))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, SPANS_TYPE),
                "kept": pa.array(deduplicated, pa.binary()),
            }
        )
