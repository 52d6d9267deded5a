"""Deduplicate unchanged values within a time interval.

A point is kept if it is the first of its field, if its value differs from the last kept one, or if
it comes at least an interval after the last kept one. Each decision depends on the previous one, so
a window function cannot express it, and a dense series is too large to scan in a single task.
Series are therefore split into chunks and processed in three steps:

1. For each chunk, build a transition table from each possible first kept point to the last kept one.
2. Fold these small tables over the series to determine each chunk's initial state.
3. Deduplicate each chunk independently, starting from that state.
"""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    element_at,
    get,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
    xxhash64,
)

from uptake.functions.periods import week_start, to_whole_seconds
from uptake.operators.distribution import (
    ROWS_PER_BLOCK,
    collect_sorted,
    null_safe_join,
    with_quantile_blocks,
)
from uptake.schemas import field_key

REPEAT_INTERVAL = timedelta(minutes=10)

# Sentinels, in epoch seconds, that sort before and after every real timestamp.
MIN_DUE_TIME = -(2**62)
MAX_DUE_TIME = 2**62


def suppress_repeats(
    points: DataFrame, interval: timedelta = REPEAT_INTERVAL
) -> DataFrame:
    """Drop repeated values from current points, processing each field in timestamp order.

    Each chunk covers one week, so it holds at most 604,800 current points, one per second.
    """
    interval_seconds = to_whole_seconds(interval)
    weekly = points.withColumn("block", unix_date(week_start("ts")))
    chunks = _with_due_times(
        _group_into_chunks(weekly, "second", "seq"), interval_seconds, by_time=True
    )
    return _deduplicate_chunks(chunks, interval_seconds).select(*points.columns)


def suppress_repeats_by_arrival(
    points: DataFrame,
    last_kept: DataFrame,
    interval: timedelta = REPEAT_INTERVAL,
    rows_per_chunk: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Drop repeated values, processing each field in arrival order (`seq`).

    `last_kept` holds the last point emitted for each field before this batch.

    Only fields with more than `rows_per_chunk` points are split, so the list collected to the driver
    is small. Every other field forms a single chunk with a known initial state.
    """
    interval_seconds = to_whole_seconds(interval)
    key_hash = xxhash64(*field_key(points))
    hot_key_counts = (
        points.groupBy(key_hash).count().where(col("count") > rows_per_chunk)
    )
    hot_keys = [hash_value for hash_value, _ in hot_key_counts.collect()]
    # A null `seq` sorts the previously emitted point first and excludes it from the output.
    seed_points = last_kept.withColumns({"block": lit(0), "seq": lit(None)})

    def build_chunks(bucketed: DataFrame, predicate: Column) -> DataFrame:
        return _group_into_chunks(
            bucketed.unionByName(seed_points).where(predicate), "seq", "second"
        )

    single_chunks = build_chunks(
        points.withColumn("block", lit(0)), ~key_hash.isin(hot_keys)
    )
    deduplicated = _deduplicate_chunks(
        single_chunks.withColumn("due", lit(MIN_DUE_TIME)), interval_seconds
    )
    if hot_keys:
        bucketed = with_quantile_blocks(
            points.where(key_hash.isin(hot_keys)), "seq", rows_per_chunk
        )
        hot_chunks = _with_due_times(
            build_chunks(bucketed, key_hash.isin(hot_keys)),
            interval_seconds,
            by_time=False,
        )
        deduplicated = deduplicated.unionByName(
            _deduplicate_chunks(hot_chunks, interval_seconds)
        )
    return deduplicated.dropna(subset="seq").select(*points.columns)


def _group_into_chunks(points: DataFrame, *sort_columns: str) -> DataFrame:
    """Collect points into a sorted `readings` array for each field and `block`."""
    with_seconds = points.withColumn("second", unix_seconds("ts"))
    return collect_sorted(
        with_seconds,
        [*field_key(points), "block"],
        struct(*sort_columns, "value"),
        "readings",
    )


def _with_due_times(
    chunks: DataFrame, interval_seconds: int, by_time: bool
) -> DataFrame:
    """Add `due`, the earliest time at which a chunk's initial value may be kept (steps 1 and 2)."""

    def build_transitions(readings: pa.Array) -> pa.Array:
        return _ChunkBatch(readings, interval_seconds).endings(by_time)

    transitions_udf = arrow_udf(
        build_transitions, "array<struct<first: bigint, last: bigint>>"
    )
    summary = struct(
        "block",
        element_at("readings", 1)["value"].alias("first_value"),
        element_at("readings", -1)["value"].alias("last_value"),
        transitions_udf("readings").alias("endings"),
    )
    key = field_key(chunks)
    summaries = collect_sorted(
        chunks.withColumn("outline", summary), key, col("outline"), "outlines"
    )
    due_times = summaries.select(
        *key, inline(_propagate_due_times(col("outlines"), interval_seconds))
    )
    return null_safe_join(chunks, due_times, [*key, "block"])


def _deduplicate_chunks(chunks: DataFrame, interval_seconds: int) -> DataFrame:
    """Deduplicate each chunk and return one row per kept point (step 3)."""

    def deduplicate(readings: pa.Array, due: pa.Array) -> pa.Array:
        return _ChunkBatch(readings, interval_seconds).kept(due.to_numpy())

    deduplicated = arrow_udf(deduplicate, dict(chunks.dtypes)["readings"])(
        "readings", "due"
    )
    points = chunks.select(*field_key(chunks), inline(deduplicated))
    return points.withColumn("ts", timestamp_seconds("second"))


def _propagate_due_times(summaries: Column, interval_seconds: int) -> Column:
    """Fold over the ordered chunk summaries of a series to compute each chunk's `due` time."""

    def update_state(state: Column, chunk: Column) -> Column:
        is_unchanged = state["value"] == chunk["first_value"]
        due = when(is_unchanged, state["second"] + interval_seconds).otherwise(
            MIN_DUE_TIME
        )
        transition = get(
            F.filter(chunk["endings"], lambda entry: entry["first"] >= due), 0
        )
        chunk_start = struct(chunk["block"].alias("block"), due.alias("due"))
        return struct(
            chunk["last_value"].alias("value"),
            coalesce(transition["last"], state["second"]).alias("second"),
            array_append(state["starts"], chunk_start).alias("starts"),
        )

    initial_state = struct(
        lit(None).cast("double").alias("value"),
        lit(None).cast("bigint").alias("second"),
        array().cast("array<struct<block: int, due: bigint>>").alias("starts"),
    )
    return aggregate(summaries, initial_state, update_state)["starts"]


class _ChunkBatch:
    """A batch of chunks flattened into contiguous arrays for vectorized processing.

    A *plateau* is a sequence of consecutive equal values within a chunk. Its first point is always
    kept, unless it starts the chunk and repeats the previous chunk's last value.
    """

    def __init__(self, chunks: pa.ListArray, interval_seconds: int):
        self.wait = interval_seconds
        self.readings = chunks.flatten()
        self.seconds = self.readings.field("second").to_numpy()
        values = self.readings.field("value").to_numpy()
        lengths = chunks.value_lengths().to_numpy()
        self.borders = np.append(0, np.cumsum(lengths))
        self.chunk = np.repeat(np.arange(len(lengths)), lengths)

        self.changed = np.append(False, values[1:] != values[:-1])
        self.changed[self.borders[:-1]] = False
        self.plateau = np.cumsum(self.changed) + self.chunk

        # Running maximum of the timestamps, offset per plateau to stay sorted for binary search.
        self.origin = self.seconds.min()
        self.span = self.seconds.max() - self.origin + 1
        self.reach = np.maximum.accumulate(
            self.plateau * self.span + self.seconds - self.origin
        )

    def first_due(self, indices: np.ndarray, due: np.ndarray) -> np.ndarray:
        """Return the index of the first point at or after `due` on each point's plateau, or -1."""
        plateau = self.plateau[indices]
        search_keys = plateau * self.span + np.clip(due - self.origin, 0, self.span)
        matches = np.searchsorted(self.reach, search_keys)
        return np.where(
            matches < np.searchsorted(self.plateau, plateau, side="right"), matches, -1
        )

    def successors(self) -> np.ndarray:
        """Map each point, assuming it is kept, to the next kept index on its plateau, or itself."""
        indices = np.arange(len(self.seconds))
        next_indices = self.first_due(indices, self.seconds + self.wait)
        return np.maximum(next_indices, indices)

    def endings(self, by_time: bool) -> pa.ListArray:
        """Return each chunk's transition table: the last kept time for each possible first one."""
        last_indices = self.successors()
        while not np.array_equal(
            next_indices := last_indices[last_indices], last_indices
        ):
            last_indices = next_indices

        # Once the value changes, the result no longer depends on the chunk's initial state.
        last_plateau_starts = np.searchsorted(
            self.plateau, self.plateau[self.borders[1:] - 1]
        )
        is_constant = (last_plateau_starts == self.borders[:-1])[self.chunk]
        is_candidate = is_constant & np.append(True, self.reach[1:] > self.reach[:-1])
        if by_time:
            chunk_start_seconds = self.seconds[self.borders[:-1]][self.chunk]
            is_candidate &= np.roll(self.seconds, 1) < chunk_start_seconds + self.wait
        is_candidate[last_plateau_starts] = True
        transitions = pa.StructArray.from_arrays(
            [
                np.where(is_constant, self.seconds, MAX_DUE_TIME),
                self.seconds[last_indices],
            ],
            ["first", "last"],
        )
        return self._regroup(transitions, is_candidate)

    def kept(self, due: np.ndarray) -> pa.ListArray:
        """Return each chunk's deduplicated points, given its `due` time."""
        keep_mask = self.changed.copy()
        first_indices = self.first_due(self.borders[:-1], due)
        keep_mask[first_indices[first_indices >= 0]] = True
        jump_table = self.successors()
        while not keep_mask[reachable := jump_table[keep_mask]].all():
            keep_mask[reachable] = True
            jump_table = jump_table[jump_table]
        return self._regroup(self.readings, keep_mask)

    def _regroup(self, rows: pa.Array, mask: np.ndarray) -> pa.ListArray:
        offsets = np.append(0, np.cumsum(mask))[self.borders]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), rows.filter(mask))
