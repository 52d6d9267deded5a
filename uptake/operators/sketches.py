"""Approximate aggregations across all series, using bounded-size sketches."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from uptake.functions.periods import to_utc_date
from uptake.operators.aggregates import QUARTILES, with_period_start
from uptake.schemas import series_key

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
REGISTER_BITS = 14


def approx_quantiles(
    points: DataFrame,
    period: timedelta,
    group_by: Sequence[str] = ("measurement", "field"),
    percentiles: Sequence[float] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of current points per group and period, within a relative `rank_error`."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("value", fractions, int(1 / rank_error))
    return (
        with_period_start(points, period)
        .groupBy(*group_by, "period_start")
        .agg(count("*").alias("n_points"), estimates.alias("estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .select(
            *group_by, "period_start", "n_points", inline(arrays_zip("pct", "estimate"))
        )
        .select(*group_by, "period_start", "pct", "n_points", "estimate")
    )


def series_cardinality(log: DataFrame) -> DataFrame:
    """Estimate distinct series and orgs per day, and distinct series over a rolling 7-day window.

    The log is scanned once; the 7-day estimate merges the daily sketches.
    """
    # Hashing skips nulls, so pair each tag with a null flag to avoid collisions.
    series_hash = xxhash64(
        *(part for tag in series_key(log) for part in (col(tag), col(tag).isNull()))
    )
    daily_sketches = log.groupBy("measurement", to_utc_date("ts").alias("day")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(series_hash, REGISTER_BITS).alias("series"),
        hll_sketch_agg("org", REGISTER_BITS).alias("orgs"),
    )
    window_7d = (
        Window.partitionBy("measurement").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "measurement",
        "day",
        "n_rows",
        hll_sketch_estimate("series").alias("n_series"),
        hll_sketch_estimate("orgs").alias("n_orgs"),
        hll_sketch_estimate(hll_union_agg("series").over(window_7d)).alias(
            "n_series_7d"
        ),
    )
