"""Sessionize each field's points into runs, split by gaps longer than an idle timeout."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    count_if,
    lit,
    max_by,
    when,
)

from uptake.functions.periods import period_start, seconds_between, to_whole_seconds
from uptake.operators.series import recency_key
from uptake.schemas import field_key

IDLE_TIMEOUT = timedelta(minutes=5)

# A partial run tracks its seconds in a bitmap of a few 64-bit words, so rewritten points count once.
MAX_PARTIAL_RUN_DURATION = timedelta(seconds=320)
WORD_BITS = 64


def _latest_point_aggregates() -> list[Column]:
    latest_aggs = (max_by(name, recency_key()).alias(name) for name in ("value", "seq"))
    return [F.max("ts").alias("ts"), *latest_aggs]


def build_partial_runs(log: DataFrame, timeout: timedelta) -> DataFrame:
    """Aggregate a log into one partial run per field and period.

    Periods are no longer than `timeout`, so a gap within one cannot end a run. The output size
    depends on the time span of a series rather than its sampling rate.
    """
    period = min(timeout, MAX_PARTIAL_RUN_DURATION)
    offset = seconds_between("period", "ts").cast("int")
    bit = call_function("shiftleft", lit(1).cast("bigint"), offset % WORD_BITS)
    distinct_seconds = sum(
        bit_count(
            bit_or(when(offset.between(start, start + WORD_BITS - 1), bit).otherwise(0))
        )
        for start in range(0, to_whole_seconds(period), WORD_BITS)
    )
    return (
        log.withColumn("period", period_start("ts", period))
        .groupBy(*field_key(log), "period")
        .agg(
            F.min("ts").alias("run_start"),
            *_latest_point_aggregates(),
            distinct_seconds.alias("n_points")
        )
        .drop("period")
    )


def merge_partial_runs(partial_runs: DataFrame, timeout: timedelta) -> DataFrame:
    """Merge partial runs (`run_start` to `ts`) that overlap or are at most `timeout` apart."""
    key = field_key(partial_runs)
    window = Window.partitionBy(*key).orderBy("run_start")
    max_previous_end = F.max("ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = seconds_between(max_previous_end, "run_start") > to_whole_seconds(
        timeout
    )
    count_aggs = (
        [F.sum("n_points").alias("n_points")]
        if "n_points" in partial_runs.columns
        else []
    )
    return (
        partial_runs.withColumn("after_pause", is_new_run)
        .withColumn("run", count_if("after_pause").over(window))
        .groupBy(*key, "run")
        .agg(
            F.min("run_start").alias("run_start"),
            *_latest_point_aggregates(),
            *count_aggs
        )
        .drop("run")
    )


def final_values(log: DataFrame, timeout: timedelta = IDLE_TIMEOUT) -> DataFrame:
    """Return the last current point of each run, with the run's start time and point count."""
    runs = merge_partial_runs(build_partial_runs(log, timeout), timeout)
    return runs.select(*field_key(log), "ts", "value", "run_start", "n_points")
