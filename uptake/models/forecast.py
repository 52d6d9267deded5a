"""Forecast running totals a few days ahead.

Downloads have weekly seasonality, so time is measured in *effective days*: each weekday is weighted
by its typical share of the weekly gain, estimated across all series. Each series is extrapolated
from its last valid close at the median of its recent gains per effective day, which is robust to
release spikes, counter resets and failed readings.
"""

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    median,
    percentile_approx,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from uptake.operators.distribution import null_safe_join
from uptake.operators.series import daily_gains
from uptake.schemas import field_key

RECENT_STEPS = 14

# When estimating weekday weights, gains are capped at this multiple of the series median.
SPIKE_LIMIT = 3.0


def fit_forecaster(
    closes: DataFrame, recent_steps: int = RECENT_STEPS, min_days: int = 14
) -> DataFrame:
    """Return one fitted model row for each field with at least `min_days` daily closes.

    `pace` is the median of the last `recent_steps` daily growth rates; a longer lookback responds
    more slowly to changes. `baseline` is the last raw close; `level` and `level_day` are the value
    and date of the last positive close.
    """
    key = field_key(closes)
    weights = _weekday_weights(closes.where(col("close") > 0))
    prior_window = (
        Window.partitionBy(*key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_valid = col("close") > 0

    def diff_from_last_valid(column: Column) -> Column:
        return column - last(when(is_valid, column), ignorenulls=True).over(
            prior_window
        )

    rate = diff_from_last_valid(col("close")) / diff_from_last_valid(
        _effective_day("day")
    )
    daily_rates = collect_list(when(col("pace") >= 0, struct("day", "pace")))
    recent_rates = sort_array(
        F.slice(sort_array(daily_rates, asc=False), 1, recent_steps)["pace"]
    )
    valid_day = when(is_valid, col("day"))
    return (
        closes.withColumn("week_profile", lit(list(accumulate(weights))))
        .withColumn("pace", when(is_valid, rate))
        .groupBy(*key, "week_profile")
        .agg(
            count("*").alias("n_days"),
            max_by("close", "day").alias("baseline"),
            coalesce(max_by("close", valid_day), lit(0.0)).alias("level"),
            coalesce(F.max(valid_day), F.max("day")).alias("level_day"),
            coalesce(
                get(recent_rates, (size(recent_rates) / 2).cast("int")), lit(0.0)
            ).alias("pace"),
        )
        .where(col("n_days") >= min_days)
    )


def forecast(model: DataFrame, first_day: date, days: int = 7) -> DataFrame:
    """Return the `forecast` close of each modelled field for `days` days from `first_day`."""
    horizon = sequence(lit(first_day), date_add(lit(first_day), days - 1))
    elapsed = _effective_day("day") - _effective_day("level_day")
    return model.withColumn("day", explode(horizon)).select(
        *field_key(model),
        "day",
        "baseline",
        greatest(col("level") + col("pace") * elapsed, lit(0.0)).alias("forecast"),
    )


def join_actuals(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Left join the observed closes to the forecasts as `actual`."""
    actuals = closes.withColumnRenamed("close", "actual")
    return null_safe_join(forecasts, actuals, [*field_key(closes), "day"], "left")


def forecast_error(scored: DataFrame) -> DataFrame:
    """Compute the median absolute error relative to the naive baseline; lower is better."""
    ratio = try_divide(
        F.abs(col("forecast") - col("actual")), F.abs(col("baseline") - col("actual"))
    )
    return scored.agg(
        count(ratio).alias("n_scored"),
        percentile_approx(ratio, 0.5).alias("relative_error"),
    )


def _weekday_weights(closes: DataFrame) -> list[float]:
    """Return seven weights that sum to seven, indexed by days since the epoch modulo 7."""
    median_gain = median("gain").over(Window.partitionBy(*field_key(closes)))
    by_weekday = (
        daily_gains(closes)
        .where(col("gain") > 0)
        .withColumn("ratio", least(col("gain") / median_gain, lit(SPIKE_LIMIT)))
        .groupBy(pmod(unix_date("day"), lit(7)))
        # Decimal sums do not depend on row order, which keeps the forecasts deterministic.
        .agg((F.sum(col("ratio").cast("decimal(8,6)")) + 1) / (count("*") + 1))
    )
    ratios = dict.fromkeys(range(7), 1) | dict(by_weekday.collect())
    return [float(7 * ratios[weekday] / sum(ratios.values())) for weekday in range(7)]


def _effective_day(date_column: str) -> Column:
    epoch_day = unix_date(date_column)
    weekday = pmod(epoch_day, lit(7))
    return epoch_day - weekday + get("week_profile", weekday)
