"""Continuously updated tables whose rows depend on adjacent rows: rates, runs and repeats.

State is kept in a table rather than in Spark's state store. Each micro-batch reads only the pages
containing the days and series it can affect, applies the same operators as the batch reports, and
writes the changes. Points can arrive arbitrarily late, and executors hold no state between batches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lag,
    lit,
    max_by,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from uptake.functions.periods import to_utc_date, seconds_between, to_whole_seconds
from uptake.operators import rates, repeats, runs
from uptake.operators.distribution import cached
from uptake.schemas import field_key
from uptake.sources.keyed_tables import KeyedTable
from uptake.sources.point_store import PointStore, with_day
from uptake.sources.tables import Batch
from uptake.streaming.runner import Job

# Partition value for runs that cross midnight. All other runs are partitioned by day.
MULTI_DAY_PARTITION = "several-days"


def derivative(
    points: DataFrame,
    period: timedelta,
    output: str,
    max_roll_over: int = rates.MAX_ROLL_OVER,
) -> Job:
    """Maintain each field's per-second rate of change by period, carrying a single sample forward.

    Each period's first and last points are stored with its rate. A new point can affect its own
    period and the next non-empty period, whose rate it may also invalidate.
    """
    keys = field_key(points)
    max_gap = max_roll_over * period
    window = Window.partitionBy(*keys).orderBy("period_start")

    def with_new_flag(samples: DataFrame, is_new: bool) -> DataFrame:
        return samples.withColumn("is_new", lit(is_new))

    def compute_affected_periods(samples: DataFrame) -> DataFrame:
        endpoints = rates.period_endpoints(
            samples, period, F.max("is_new").alias("is_new")
        )
        gap_secs = seconds_between(lag("period_start").over(window), "period_start")
        follows_new = lag("is_new").over(window) & (gap_secs <= max_gap.total_seconds())
        return (
            rates.with_rates(with_day(endpoints, "period_start"), period, max_roll_over)
            .withColumn("is_affected", col("is_new") | follows_new)
            .where("is_affected")
            .drop("is_new", "is_affected")
        )

    schema = compute_affected_periods(with_new_flag(points, is_new=True)).schema
    table = KeyedTable(
        points.sparkSession, output, schema, [*keys, "period_start"], ["day"]
    )

    def store_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            lookup_keys = _expand_to_nearby_days(batch_df, max_gap + period)
            existing = table.find(lookup_keys)
            history = rates.endpoints_to_log(existing)
            samples = with_new_flag(batch_df, is_new=True).unionByName(
                with_new_flag(history, is_new=False)
            )
            table.upsert(compute_affected_periods(samples), batch)

    def read_rates() -> DataFrame:
        return table.read().select(*keys, "period_start", "rate").dropna(subset="rate")

    return Job(points, store_batch, read_rates)


def final_values(
    points: DataFrame, output: str, timeout: timedelta = runs.IDLE_TIMEOUT
) -> Job:
    """Maintain the last point of each run. A late point may extend a run or merge two runs."""
    keys = field_key(points)

    def with_span(runs_df: DataFrame) -> DataFrame:
        day = to_utc_date("run_start")
        span = when(day == to_utc_date("ts"), day.cast("string")).otherwise(
            MULTI_DAY_PARTITION
        )
        return runs_df.withColumn("span", span)

    def to_partial_runs(df: DataFrame) -> DataFrame:
        return runs.build_partial_runs(df, timeout).drop("n_points")

    schema = with_span(to_partial_runs(points)).schema
    table = KeyedTable(
        points.sparkSession, output, schema, [*keys, "run_start"], ["span"]
    )

    def store_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            spans = explode(array(col("day").cast("string"), lit(MULTI_DAY_PARTITION)))
            lookup_keys = _expand_to_nearby_days(batch_df, timeout).select(
                *keys, spans.alias("span")
            )
            existing = table.find(lookup_keys)
            partial_runs = to_partial_runs(batch_df).unionByName(existing.drop("span"))
            table.revise(
                existing,
                with_span(runs.merge_partial_runs(partial_runs, timeout)),
                batch,
            )

    return Job(points, store_batch, lambda: table.read().drop("seq", "span"))


def suppress_repeats(
    points: DataFrame, output: str, interval: timedelta = repeats.REPEAT_INTERVAL
) -> Job:
    """Emit a point only if its value changed or `interval` has elapsed since the last one emitted.

    Points are evaluated in arrival order. The state table of last emitted points is updated after
    the output is written, so a batch that fails between the two writes replays from the same state.
    """
    spark = points.sparkSession
    keys = field_key(points)
    point_store = PointStore(spark, f"{output}/points")
    state_table = KeyedTable(spark, f"{output}/last-passed", points.schema, keys)

    def store_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            state = state_table.find(batch_df.select(*keys))
            with cached(
                repeats.suppress_repeats_by_arrival(batch_df, state, interval)
            ) as emitted:
                point_store.append(with_day(emitted), batch)
                latest_cols = (
                    max_by(name, "seq").alias(name) for name in ("value", "ts", "seq")
                )
                state_table.upsert(emitted.groupBy(*keys).agg(*latest_cols), batch)

    return Job(points, store_batch, point_store.points)


def _expand_to_nearby_days(points: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pair each point's field key with every `day` within `max_gap` of its timestamp."""
    ts_secs = unix_seconds("ts")
    margin = to_whole_seconds(max_gap)
    start, end = (
        to_utc_date(timestamp_seconds(ts_secs + offset)) for offset in (-margin, margin)
    )
    return points.select(*field_key(points), explode(sequence(start, end)).alias("day"))
