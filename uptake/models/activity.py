"""Impute a community's active users for polls where the source did not report them.

The log ratio of active to total users is modelled as a per-series level plus an hour-of-week
seasonality shared by all series. The two terms are fitted alternately (backfitting), so a series
that is only polled at night is not mistaken for a low-activity one. Polls are pre-aggregated by
series and hour of the week, leaving at most 168 rows per series.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    from_json,
    get,
    greatest,
    hour,
    least,
    lit,
    log1p,
    struct,
    weekday,
    when,
)

from uptake.functions.periods import timestamp_literal
from uptake.operators.distribution import join_lookup, materialize
from uptake.operators.reshape import pivot_fields
from uptake.schemas import series_key

HOURS_IN_WEEK = 168
FIT_ITERATIONS = 3

# Decimal sums do not depend on row order, which keeps the estimates deterministic.
EXACT_DECIMAL_TYPE = "decimal(24,9)"


class ActivityModel(NamedTuple):
    """A `level` per `series`, the shared seasonality, and the default level for unseen series."""

    levels: DataFrame
    rhythm: list[float]
    usual_level: float


def community_polls(log: DataFrame, test_start: datetime) -> DataFrame:
    """Return polls with `total_users` > 0 and a `split`: train, test or missing (active users)."""
    split = (
        when(col("active_users").isNull(), "missing")
        .when(col("ts") < timestamp_literal(test_start), "train")
        .otherwise("test")
    )
    series = struct(*series_key(log)).alias("series")
    polls = pivot_fields(log, ["total_users", "active_users"]).where(
        col("total_users") > 0
    )
    return polls.select(
        series, "ts", "total_users", "active_users", split.alias("split")
    )


def fit_activity(training_polls: DataFrame) -> ActivityModel:
    """Fit the model to polls with a known active user count."""
    log_ratio = _log_active() - log1p("total_users")
    series_hours = training_polls.groupBy("series", _hour_of_week().alias("hour")).agg(
        count("*").alias("n"), _exact_sum(log_ratio).alias("share")
    )
    series_hours = materialize(series_hours, "activity-cells")
    series_window = Window.partitionBy("series")

    def with_levels(seasonality: list[float]) -> DataFrame:
        residual = (
            col("share") - col("n") * get(_array_literal(seasonality), "hour")
        ).cast(EXACT_DECIMAL_TYPE)
        total = F.sum(residual).over(series_window).cast("double")
        return series_hours.withColumn("level", total / F.sum("n").over(series_window))

    seasonality = [0.0] * HOURS_IN_WEEK
    default_level = 0.0
    for _ in range(FIT_ITERATIONS):
        weighted_level = col("n") * col("level")
        hourly_totals = (
            with_levels(seasonality)
            .groupBy("hour")
            .agg(
                F.sum("n").alias("n"),
                _exact_sum(col("share") - weighted_level).alias("left"),
                _exact_sum(weighted_level).alias("levels"),
            )
        )
        rows = sorted(hourly_totals.collect())
        for row in rows:
            # A pseudocount of one shrinks the effect of rarely observed hours towards zero.
            seasonality[row["hour"]] = row["left"] / (row["n"] + 1)
        if rows:
            default_level = sum(row["levels"] for row in rows) / sum(
                row["n"] for row in rows
            )
    levels = with_levels(seasonality).select("series", "level").distinct()
    return ActivityModel(levels, seasonality, default_level)


def estimate_activity(polls: DataFrame, model: ActivityModel) -> DataFrame:
    """Add an `estimate` column with the predicted active users for each poll."""
    level = coalesce("level", lit(model.usual_level))
    log_active = (
        log1p("total_users")
        + level
        + get(_array_literal(model.rhythm), _hour_of_week())
    )
    estimate = least(greatest(expm1(log_active), lit(0.0)), lit(float(2**63)))
    polls_with_level = join_lookup(polls, model.levels, "series", "ts")
    return polls_with_level.withColumn("estimate", estimate).drop("level")


def activity_error(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute log error for each split."""
    error = F.abs(log1p("estimate") - _log_active())
    return (
        estimates.where(col("active_users").isNotNull())
        .groupBy("split")
        .agg(count("*").alias("n_polls"), avg(error).alias("mean_error"))
    )


def _log_active() -> Column:
    return log1p(greatest("active_users", lit(0.0)))


def _hour_of_week() -> Column:
    return weekday("ts") * 24 + hour("ts")


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast(EXACT_DECIMAL_TYPE)).cast("double")


def _array_literal(values: list[float]) -> Column:
    return from_json(lit(str(values)), "array<double>")
