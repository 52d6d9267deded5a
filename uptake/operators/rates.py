"""Rates of change with respect to time or another field."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lag,
    max_by,
    struct,
    try_divide,
    when,
)

from uptake.functions.periods import period_start, seconds_between, to_whole_seconds
from uptake.operators.aggregates import with_period_start
from uptake.operators.distribution import null_safe_join, task_count
from uptake.operators.series import current_points, recency_key
from uptake.schemas import field_key, series_key

MAX_ROLL_OVER = 10
ENDS = ("first", "last")


def period_endpoints(
    log: DataFrame, period: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Return each period's first and last current point as `first_ts`, `last_value`, etc."""
    endpoint_aggs = (
        max_by(name, recency_key(earliest=end == "first")).alias(f"{end}_{name}")
        for end in ENDS
        for name in ("value", "seq")
    )
    return (
        with_period_start(log, period)
        .groupBy(*field_key(log), "period_start")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *endpoint_aggs,
            *extra_aggs,
        )
    )


def endpoints_to_log(endpoints: DataFrame) -> DataFrame:
    """Convert `period_endpoints` output to log rows that can be re-aggregated with newer points."""
    points = (
        struct(*(col(f"{end}_{name}").alias(name) for name in ("value", "ts", "seq")))
        for end in ENDS
    )
    return endpoints.select(*field_key(endpoints), inline(array(*points)))


def with_rates(
    endpoints: DataFrame, period: timedelta, max_roll_over: int = MAX_ROLL_OVER
) -> DataFrame:
    """Add the per-second `rate` and its start time, `from_ts`, to `period_endpoints` output.

    A period with a single point rolls it over as the start of the next non-empty period, if that
    begins at most `max_roll_over` periods later. With fewer than two points, `rate` is null.
    """
    window = Window.partitionBy(*field_key(endpoints)).orderBy("period_start")

    def previous(column: str) -> Column:
        return lag(column).over(window)

    elapsed_seconds = seconds_between(previous("period_start"), "period_start")
    rolls_over = (previous("first_ts") == previous("last_ts")) & (
        elapsed_seconds <= max_roll_over * to_whole_seconds(period)
    )
    from_ts = when(rolls_over, previous("last_ts")).otherwise(col("first_ts"))
    from_value = when(rolls_over, previous("last_value")).otherwise(col("first_value"))
    rate = try_divide(
        col("last_value") - from_value, seconds_between(from_ts, "last_ts")
    )
    return endpoints.withColumns({"from_ts": from_ts, "rate": rate})


def derivative(
    log: DataFrame, period: timedelta, max_roll_over: int = MAX_ROLL_OVER
) -> DataFrame:
    """Compute each field's change per second for every period with two samples to compare.

    A highly compressed file can hold millions of periods, too many for the task that reads it, so
    the points are counted and repartitioned to a bounded partition size before aggregation.
    """
    key = field_key(log)
    partition_args = task_count(log, log.count())
    endpoints = period_endpoints(
        log.repartition(*partition_args, *key, period_start("ts", period)), period
    )
    return (
        with_rates(endpoints.repartition(*partition_args, *key), period, max_roll_over)
        .where(col("rate").isNotNull())
        .withColumnRenamed("last_ts", "to_ts")
        .select(*key, "period_start", "from_ts", "to_ts", "rate")
    )


def derivative_by_field(log: DataFrame, period: timedelta, variable: str) -> DataFrame:
    """Compute the other fields' change per unit change in the `variable` field for each period.

    Changes are measured between the variable's first and last timestamps in the period. Fields
    without a point at both are omitted, as are periods in which the variable has no net change.
    """
    is_variable = col("field") == variable
    period_key = [*series_key(log), "period_start"]
    variable_changes = (
        period_endpoints(log.where(is_variable), period)
        .withColumn("variable_change", col("last_value") - col("first_value"))
        .where(col("variable_change") != 0)
        .select(*period_key, "first_ts", "last_ts", "variable_change")
    )

    def value_at(ts_column: str) -> Column:
        return F.max(when(col("ts") == col(ts_column), col("value")))

    key = [*field_key(log), "period_start"]
    return (
        null_safe_join(
            with_period_start(current_points(log.where(~is_variable)), period),
            variable_changes.withColumn("ts", explode(array("first_ts", "last_ts"))),
            [*period_key, "ts"],
        )
        .groupBy(*key, "variable_change")
        .agg((value_at("last_ts") - value_at("first_ts")).alias("field_change"))
        .where(col("field_change").isNotNull())
        .select(*key, "field_change", "variable_change")
        .withColumn("rate", col("field_change") / col("variable_change"))
    )
