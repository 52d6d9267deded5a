"""Dashboard and maintenance queries on the time series store."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from uptake.functions.periods import MINUTE, WEEK, timestamp_literal
from uptake.operators import coverage, messages, series
from uptake.operators.distribution import cached, materialize
from uptake.operators.projects import platform_field_filter
from uptake.plans import archive, dashboards, maintenance, retention
from uptake.queries.settings import RUN_TIME
from uptake.schemas import SERIES
from uptake.sources.filesystem import scratch_folder
from uptake.sources.inputs import Inputs

# The eight-week time range covered by the charts.
CHART_START = datetime(2023, 11, 20, tzinfo=UTC)
CHART_END = datetime(2024, 1, 15, tzinfo=UTC)

# A series that is polled daily is considered stale after this long without data.
SILENCE = timedelta(hours=26)


def write_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the point log partitioned by day and read it back."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "load")
    return maintenance.load_points(inputs.points, out / "store").points()


def resolve_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to one row per point using last-write-wins deduplication."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "compact")
    return maintenance.write_compacted(inputs.points, out / "store").read().drop("day")


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read two weeks of container image pulls for a chart."""
    return series.read_series(
        Inputs(spark, data_dir).points,
        measurement="usage",
        field="pulls",
        start=datetime(2023, 12, 11, 6, tzinfo=UTC),
        stop=datetime(2023, 12, 25, 18, tzinfo=UTC),
        tags={"platform": "dockerhub"},
    )


def downsample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to one row per minute."""
    return series.downsample(
        series.current_points(Inputs(spark, data_dir).points), MINUTE
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every panel of the bundled dashboards, each with its own query, range and step."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "dashboards")
    panels = dashboards.load_panels()
    return dashboards.refresh_dashboards(
        inputs.points, panels, RUN_TIME, out / "charts"
    ).read()


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's latest value as of a fixed time, with its seven-day change."""
    as_of = datetime(2024, 1, 10, 12, tzinfo=UTC)
    latest = series.latest_values(Inputs(spark, data_dir).points, as_of, WEEK)
    return latest.withColumnRenamed("change", "week_change")


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to daily values, filling gaps by forward fill and interpolation."""
    log = Inputs(spark, data_dir).points
    in_range = log.where(
        (log.ts >= timestamp_literal(CHART_START))
        & (log.ts < timestamp_literal(CHART_END))
    )
    return series.fill_gaps(series.daily_closes(in_range))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 26 hours in each series, including ongoing gaps."""
    return series.collection_gaps(Inputs(spark, data_dir).points, CHART_END, SILENCE)


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets with missing or stale metrics, and series with no matching target."""
    inputs = Inputs(spark, data_dir)
    return coverage.target_coverage(inputs.targets, inputs.points, CHART_END, SILENCE)


def align_series_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the org's last known popularity rank to each image pull count using an as-of join."""
    log = Inputs(spark, data_dir).points
    owner = {"owner": lower("org")}
    pulls = series.current_points(
        log.where(platform_field_filter("dockerhub", "pulls"))
    ).withColumns(owner)
    ranks = log.where(platform_field_filter("distrowatch", "rank")).withColumns(owner)
    return series.join_as_of(
        pulls, ranks, ["host", "owner"], timedelta(hours=48)
    ).select(
        *SERIES,
        "ts",
        col("value").alias("pulls"),
        col("known_value").alias("rank"),
        col("known_ts").alias("rank_ts"),
    )


def write_metric_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the store as text files split by measurement, day and size, and return a summary."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "archive")
    points = series.current_points(
        series.repartition_by_time(inputs.points), within=["day"]
    )
    archive.write_archive(points, out / "archive", out / "quarantine", arranged=True)
    return archive.describe_archive(archive.read_archive(spark, out / "archive"))


def rollup_and_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace old points with hourly and daily rollups, retaining the last week of raw data."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "retention")
    maintenance.load_points(inputs.points, out / "store")
    tiered_store = retention.TieredStore(spark, out / "store", out / "summaries")
    tiered_store.roll_up(date(2023, 12, 18), date(2024, 1, 8), out / "quarantine")
    return tiered_store.read()


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily rollup, then incrementally refresh the rows affected by the feed."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "rollup")
    maintenance.build_daily_rollup(inputs.points, out / "daily")
    with cached(messages.to_points(messages.decode(inputs.messages))) as decoded:
        incoming = series.current_points(
            series.repartition_by_time(decoded), within=["day"]
        )
        incoming = materialize(incoming.drop("day"), "incoming")
    log = series.append_as_latest_write(inputs.points, incoming)
    return maintenance.refresh_daily_rollup(log, incoming, out / "daily").read()
