"""Queries that aggregate or downsample the stored time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from uptake.functions.periods import DAY, HOUR, WEEK, to_utc_date
from uptake.operators import aggregates, rates, repeats, runs, series, sketches
from uptake.queries.settings import HISTOGRAM_BOUNDS, HISTOGRAM_FIELDS
from uptake.schemas import SERIES
from uptake.sources.inputs import Inputs


def _current(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    log = Inputs(spark, data_dir).points
    return series.current_points(series.filter_fields(log, *fields) if fields else log)


def _period_start_as_date(df: DataFrame, name: str) -> DataFrame:
    """Rename `period_start` to `name` and convert it to a UTC date."""
    return df.withColumnRenamed("period_start", name).withColumn(
        name, to_utc_date(name)
    )


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics for each field: count, min, max, mean, sum and dispersion."""
    return _period_start_as_date(
        aggregates.basic_stats(_current(spark, data_dir), DAY), "day"
    )


def summary_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active user points with their daily mean and max added as separate fields."""
    points = _current(spark, data_dir, "active_users")
    suffixes = {"mean_value": "_mean", "max_value": "_max"}
    return aggregates.summary_to_points(
        aggregates.basic_stats(points, DAY), suffixes, originals=points
    )


def min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly min and max of each field."""
    return _period_start_as_date(
        aggregates.min_max(_current(spark, data_dir), WEEK), "week_start"
    )


def derivative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's per-second rate of change by hour, carrying single samples forward."""
    return rates.derivative(Inputs(spark, data_dir).points, HOUR)


def derivative_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly change in other fields per star gained."""
    log = Inputs(spark, data_dir).points
    return _period_start_as_date(
        rates.derivative_by_field(log, WEEK, "stars"), "week_start"
    )


def final_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's last value before every five-minute inactivity gap."""
    return runs.final_values(Inputs(spark, data_dir).points)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly per-bucket and cumulative counts for open issues, active users and ranks."""
    points = _current(spark, data_dir, *HISTOGRAM_FIELDS)
    return _period_start_as_date(
        aggregates.histogram(points, WEEK, HISTOGRAM_BOUNDS), "week_start"
    )


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact weekly quartiles for each field using two common definitions."""
    return _period_start_as_date(
        aggregates.quantiles(_current(spark, data_dir), WEEK), "week_start"
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly occurrences of each value of rank, open issues and banned users."""
    points = _current(spark, data_dir, "rank", "open_issues", "banned_users")
    return _period_start_as_date(aggregates.value_counts(points, WEEK), "week_start")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each day's top ten and bottom ten series by mean pulls."""
    ranked = aggregates.top_k(
        _current(spark, data_dir, "pulls"), DAY, directions=("top", "bottom")
    )
    mean = col("score").alias("mean_value")
    return _period_start_as_date(ranked, "day").select(
        "direction", "day", "rank", *SERIES, mean, "ts", "value"
    )


def suppress_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop consecutive duplicate values for up to ten minutes at a time."""
    return repeats.suppress_repeats(_current(spark, data_dir)).drop("seq")


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's weekly quartiles across all series, for comparing projects."""
    return _period_start_as_date(
        sketches.approx_quantiles(_current(spark, data_dir), WEEK), "week_start"
    )


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and orgs per day, and distinct series over a trailing week."""
    return sketches.series_cardinality(Inputs(spark, data_dir).points)
