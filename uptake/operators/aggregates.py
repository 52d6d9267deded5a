"""Aggregate current points by series, field and period.

Every result has a `period_start` timestamp. A series has at most one current point per second, so
the period length bounds the group size regardless of how dense the series is.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from fnmatch import fnmatchcase
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    row_number,
    signum,
    sqrt,
    struct,
    var_samp,
    when,
)

from uptake.functions.periods import period_start
from uptake.operators.distribution import null_safe_join
from uptake.schemas import field_key, series_key

AGGREGATIONS = {"sum": F.sum, "mean": avg, "min": F.min, "max": F.max}
QUARTILES = (25, 50, 75)
VARIANCE_MODULUS = 2.0**16
SUMMARY_FIGURES = ("n_points", "min_value", "max_value", "sum_value", "last_value")


class Buckets(NamedTuple):
    """Bucket upper bounds for the given fields of a measurement, or its default if none given."""

    measurement: str
    borders: Sequence[float]
    fields: Sequence[str] = ()


def with_period_start(points: DataFrame, period: timedelta) -> DataFrame:
    """Add a `period_start` column."""
    return points.withColumn("period_start", period_start("ts", period))


def min_max(points: DataFrame, period: timedelta) -> DataFrame:
    """Compute the minimum and maximum value per series, field and period."""
    return (
        with_period_start(points, period)
        .groupBy(*field_key(points), "period_start")
        .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    )


def sample_variance(value: Column) -> Column:
    """Compute a sample variance that is numerically stable for large values with a small spread.

    The standard online update loses precision when values share leading digits. Reducing nearby
    values modulo a power of two preserves their differences exactly unless they straddle a multiple
    of it, so this uses the first of two offset remainders that does not wrap around. The result is
    still a plain aggregate that can be merged across tasks and micro-batches.
    """

    def remainders(column: Column) -> list[Column]:
        remainder = column % VARIANCE_MODULUS
        return [
            remainder,
            (remainder + signum(column) * VARIANCE_MODULUS / 2) % VARIANCE_MODULUS,
        ]

    min_value, max_value = F.min(value), F.max(value)
    candidates = (
        when(high - low == max_value - min_value, var_samp(remainder))
        for remainder, low, high in zip(
            *map(remainders, (value, min_value, max_value)), strict=True
        )
    )
    return coalesce(*candidates, var_samp(value))


def basic_stat_columns() -> list[Column]:
    """Return count, min, max, mean, sum, sample variance and standard deviation of `value`."""
    variance = sample_variance(col("value"))
    return [
        count("*").alias("n_points"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        F.sum("value").alias("sum_value"),
        variance.alias("variance"),
        sqrt(variance).alias("stdev"),
    ]


def basic_stats(points: DataFrame, period: timedelta) -> DataFrame:
    """Compute summary statistics per period; `variance` and `stdev` are null for a single point."""
    return (
        with_period_start(points, period)
        .groupBy(*field_key(points), "period_start")
        .agg(*basic_stat_columns())
    )


def summary_to_points(
    summary: DataFrame, suffixes: Mapping[str, str], originals: DataFrame | None = None
) -> DataFrame:
    """Unpivot summary columns into storable points, optionally unioned with `originals`.

    Each column becomes a suffixed field, such as pulls_mean, timestamped at the period start.
    """
    fields = (
        struct(
            concat("field", lit(suffix)).alias("field"),
            col(column).cast("double").alias("value"),
        )
        for column, suffix in suffixes.items()
    )
    derived = summary.select(
        *series_key(summary), inline(array(*fields)), col("period_start").alias("ts")
    ).dropna(subset="value")
    return (
        derived
        if originals is None
        else derived.union(originals.select(*derived.columns))
    )


def summarise(
    points: DataFrame, periods: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute the rollups that replace raw points, grouped by series, field and `periods`."""
    return points.groupBy(*field_key(points), *periods).agg(
        count("*").alias("n_points"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        max_by("value", "ts").alias("last_value"),
        F.max("ts").alias("last_ts"),
        *extra_aggs,
    )


def merge_summaries(
    summaries: DataFrame, periods: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial `summarise` results, equivalent to summarising all their points at once."""
    return summaries.groupBy(*field_key(summaries), *periods).agg(
        F.sum("n_points").alias("n_points"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("sum_value").alias("sum_value"),
        max_by("last_value", "last_ts").alias("last_value"),
        F.max("last_ts").alias("last_ts"),
        *extra_aggs,
    )


def value_counts(points: DataFrame, period: timedelta) -> DataFrame:
    """Count the occurrences of each distinct value per series, field and period."""
    return (
        with_period_start(points, period)
        .groupBy(*field_key(points), "period_start", "value")
        .agg(count("*").alias("n_points"))
    )


def cumulative_counts(bounds: Sequence[float]) -> list[Column]:
    """Return the count of values at or below each upper bound, followed by the total for +Inf."""
    if any(low >= high for low, high in pairwise(bounds)):
        raise ValueError(f"bucket borders must rise strictly, got {bounds}")
    return [*(count_if(col("value") <= bound) for bound in bounds), count("*")]


def border_labels(bounds: Sequence[float]) -> list[str]:
    """Return the `le` labels corresponding to `cumulative_counts`."""
    return [*(repr(float(bound)).removesuffix(".0") for bound in bounds), "+Inf"]


def histogram(
    points: DataFrame, period: timedelta, bounds: Sequence[float]
) -> DataFrame:
    """Return one row per bucket, including empty buckets; `le` is the inclusive upper bound.

    `n_bucket` counts the period's values in the bucket, `n_cumulative` counts those at or below its
    upper bound, and `n_running` is the running total of `n_cumulative` across periods.
    """
    key = field_key(points)
    labels = border_labels(bounds)
    running_window = Window.partitionBy(*key).orderBy("period_start")
    period_counts = col("now")
    running_counts = col("ever")
    buckets = (
        struct(
            lit(label).alias("le"),
            (period_counts[index] - (period_counts[index - 1] if index else 0)).alias(
                "n_bucket"
            ),
            period_counts[index].alias("n_cumulative"),
            running_counts[index].alias("n_running"),
        )
        for index, label in enumerate(labels)
    )
    return (
        with_period_start(points, period)
        .groupBy(*key, "period_start")
        .agg(array(*cumulative_counts(bounds)).alias("now"))
        .withColumn(
            "ever",
            array(
                *(
                    F.sum(period_counts[i]).over(running_window)
                    for i in range(len(labels))
                )
            ),
        )
        .select(*key, "period_start", inline(array(*buckets)))
    )


def histograms(
    points: DataFrame, period: timedelta, buckets: Sequence[Buckets]
) -> DataFrame:
    """Apply `histogram` with bounds per measurement and field, skipping unconfigured fields."""
    results, already_matched = [], lit(False)
    for measurement, bounds, fields in sorted(
        buckets, key=lambda spec: not spec.fields
    ):
        matches = (col("measurement") == measurement) & (
            not fields or col("field").isin(*fields)
        )
        results.append(
            histogram(points.where(matches & ~already_matched), period, bounds)
        )
        already_matched |= matches
    return reduce(DataFrame.union, results)


def quantiles(
    points: DataFrame, period: timedelta, percentiles: Sequence[float] = QUARTILES
) -> DataFrame:
    """Compute exact type 7 and type 8 quantiles (Hyndman and Fan, 1996), one row per `pct`.

    Ranks are derived from distinct value counts, so no group is ever held in memory.
    """
    if not all(0 <= percentile <= 100 for percentile in percentiles):
        raise ValueError(f"percents must be between 0 and 100, got {percentiles}")
    key = [*field_key(points), "period_start"]
    n = col("n")
    running_window = Window.partitionBy(*key).orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = value_counts(points, period).withColumns(
        {
            "last_rank": F.sum("n_points").over(running_window),
            "n": F.sum("n_points").over(full_window),
        }
    )

    def interpolate_at(position: Column) -> Column:
        rank = least(greatest(position, lit(1.0)), n)
        lower, upper = (
            F.min(when(col("last_rank") >= round_fn(rank), col("value")))
            for round_fn in (floor, ceil)
        )
        return lower + (rank - floor(rank)) * (upper - lower)

    rows = (
        struct(
            lit(percentile).alias("pct"),
            n.alias("n_points"),
            interpolate_at((n - 1) * (percentile / 100) + 1).alias("r7"),
            interpolate_at(((3 * n + 1) * (percentile / 100) + 1) / 3).alias("r8"),
        )
        for percentile in percentiles
    )
    return (
        ranked.groupBy(*key, n)
        .agg(array(*rows).alias("rows"))
        .select(*key, inline("rows"))
    )


def matching_tags(points: DataFrame, patterns: Sequence[str]) -> list[str]:
    """Return the series key columns that match any of the glob patterns, in pattern order."""
    tags = series_key(points)
    matches_by_pattern = [
        [tag for tag in tags if fnmatchcase(tag, pattern)] for pattern in patterns
    ]
    if not all(matches_by_pattern):
        raise ValueError(f"each of {list(patterns)} must fit one of {tags}")
    return list(dict.fromkeys(tag for matches in matches_by_pattern for tag in matches))


def top_k_per_group(
    scores: DataFrame,
    partition_by: Sequence[str],
    order_by: Column,
    tiebreakers: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the first `k` rows of each group with their `rank`.

    Spark limits each group to `k` rows per task before the shuffle.
    """
    rank_window = Window.partitionBy(*partition_by).orderBy(order_by, *tiebreakers)
    return scores.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def top_k(
    points: DataFrame,
    period: timedelta,
    k: int = 10,
    aggregation: str = "mean",
    group_by: Sequence[str] | None = None,
    directions: Sequence[str] = ("top",),
) -> DataFrame:
    """Return points in the `k` highest ('top') or lowest ('bottom') groups per field and period.

    Points are grouped by series unless `group_by` lists tag names or glob patterns. Adds
    `direction`, `rank` and the group's `score`. Ties are broken by the grouping columns, nulls first.
    """
    sort_orders = {"top": desc("score"), "bottom": asc("score")}
    tags = series_key(points) if group_by is None else matching_tags(points, group_by)
    partition_by = ["field", "period_start"]
    points = with_period_start(points, period)
    scores = points.groupBy(*partition_by, *tags).agg(
        AGGREGATIONS[aggregation]("value").alias("score")
    )
    ranked_groups, *other_rankings = (
        top_k_per_group(
            scores, partition_by, sort_orders[direction], tags, k
        ).withColumn("direction", lit(direction))
        for direction in directions
    )
    for ranking in other_rankings:
        ranked_groups = ranked_groups.unionByName(ranking)
    return null_safe_join(points, ranked_groups, [*partition_by, *tags])


def filter_top_groups(
    points: DataFrame,
    period: timedelta,
    fields: Sequence[str],
    k: int,
    group_by: Sequence[str],
) -> DataFrame:
    """Keep all points of groups that rank in a period's top `k` by mean for any of `fields`.

    Points are grouped by measurement and the tags matching the glob patterns in `group_by`.
    """
    matched_tags = matching_tags(points, ["measurement", *group_by])
    tags = [tag for tag in series_key(points) if tag in matched_tags]
    period_points = with_period_start(points, period)
    partition_by = ["field", "period_start"]
    ranking_points = period_points.where(col("field").isin(*fields))
    means = ranking_points.groupBy(*partition_by, *tags).agg(
        avg("value").alias("score")
    )
    top_groups = top_k_per_group(means, partition_by, desc("score"), tags, k).select(
        "period_start", *tags
    )
    return null_safe_join(
        period_points, top_groups, top_groups.columns, "left_semi"
    ).select(*points.columns)
