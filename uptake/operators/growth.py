"""Growth reports for cumulative counters. Each first aggregates the log by day or week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    lag,
    lit,
    lower,
    max_by,
    median,
    min_by,
    stddev_pop,
    try_divide,
    unix_date,
    when,
)

from uptake.functions.periods import to_utc_date, week_start
from uptake.operators.series import daily_closes, daily_gains, recency_key
from uptake.schemas import field_key


def daily_increase(points: DataFrame) -> DataFrame:
    """Compute each counter's daily increase from the deltas between its current points.

    Values of 0 or less are failed readings and are skipped. A drop below half the previous value is
    a counter reset, so the full new value is used as the delta. Intraday deltas are summed per day;
    deltas across day boundaries are then added from the daily aggregates.
    """
    key = field_key(points)

    def delta_columns(previous: Column, value: Column) -> dict[str, Column]:
        is_reset = value < previous / 2
        return {
            "step": when(is_reset, value).otherwise(value - previous),
            "is_reset": is_reset,
        }

    day_window = Window.partitionBy(*key, "day").orderBy("ts")
    daily_stats = (
        points.where(col("value") > 0)
        .withColumn("day", to_utc_date("ts"))
        .withColumns(delta_columns(lag("value").over(day_window), col("value")))
        .groupBy(*key, "day")
        .agg(
            coalesce(F.sum("step"), lit(0.0)).alias("increase"),
            count("step").alias("n_steps"),
            count_if("is_reset").alias("n_resets"),
            min_by("value", "ts").alias("opening"),
            max_by("value", "ts").alias("close"),
        )
    )
    previous_close = lag("close").over(Window.partitionBy(*key).orderBy("day"))
    return (
        daily_stats.withColumns(delta_columns(previous_close, col("opening")))
        .select(
            *key,
            "day",
            (col("increase") + coalesce("step", lit(0.0))).alias("increase"),
            (col("n_steps") + col("step").isNotNull().cast("int")).alias("n_steps"),
            (col("n_resets") + when(col("is_reset"), 1).otherwise(0)).alias("n_resets"),
        )
        .where(col("n_steps") > 0)
    )


def weekly_growth(log: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Compute weekly closing values, week-over-week gain and growth, and a moving average gain."""
    key = field_key(log)
    closes = log.groupBy(*key, week_start("ts").alias("week_start")).agg(
        max_by("value", recency_key()).alias("close_value")
    )
    series_window = Window.partitionBy(*key).orderBy(unix_date("week_start"))
    previous_close = F.max("close_value").over(series_window.rangeBetween(-7, -7))
    gain = col("close_value") - previous_close
    return closes.withColumns(
        {"gain": gain, "growth": try_divide(gain, previous_close)}
    ).withColumn(
        "mean_gain",
        avg("gain").over(series_window.rangeBetween(-7 * (window_weeks - 1), 0)),
    )


def growth_spikes(
    log: DataFrame, threshold: float = 6, min_days: int = 14
) -> DataFrame:
    """Return days whose gain is more than `threshold` median absolute deviations from the median."""
    key = field_key(log)
    series_window = Window.partitionBy(*key)
    deviation = col("gain") - col("median_gain")
    return (
        daily_gains(daily_closes(log))
        .withColumn("median_gain", median("gain").over(series_window))
        .withColumns(
            {
                "mad": median(F.abs(deviation)).over(series_window),
                "n": count("*").over(series_window),
            }
        )
        .where((col("n") >= min_days) & (col("mad") > 0))
        .where(F.abs(deviation) > threshold * col("mad"))
        .select(*key, "day", "gain", "median_gain", "mad")
        .withColumn("score", deviation / col("mad"))
    )


def gain_correlation(
    log: DataFrame, x_filter: Column, y_filter: Column, min_days: int = 7
) -> DataFrame:
    """Compute the Pearson correlation of daily gains between two series groups per lowercased org.

    `x_filter` and `y_filter` select the groups by tags and field. Only days on which both groups
    have a gain are included, and the correlation is null if either is constant.
    """
    gains = daily_gains(
        daily_closes(log.where(col("org").isNotNull() & (x_filter | y_filter)))
    )
    paired_gains = (
        gains.groupBy(lower("org").alias("org"), "day")
        .agg(
            F.sum(when(x_filter, col("gain"))).alias("x"),
            F.sum(when(y_filter, col("gain"))).alias("y"),
        )
        .dropna()
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return (
        paired_gains.groupBy("org")
        .agg(
            count("*").alias("n_days"),
            when(both_vary, correlation).alias("correlation"),
        )
        .where(col("n_days") >= min_days)
    )
