"""Queries on project growth: reports and models fitted to historical data."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from uptake.models import trends
from uptake.operators import growth, linking, projects
from uptake.operators.messages import DEFAULT_HOST
from uptake.operators.series import (
    current_points,
    daily_closes,
    daily_gains,
    filter_fields,
)
from uptake.plans import training
from uptake.queries.settings import CUMULATIVE_FIELDS
from uptake.schemas import SERIES
from uptake.sources.filesystem import scratch_folder
from uptake.sources.inputs import Inputs

# Models are trained on data before this week and evaluated on it.
HELD_OUT_WEEK = datetime(2024, 1, 8, tzinfo=UTC)


def _load_points(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return filter_fields(Inputs(spark, data_dir).points, *fields)


def daily_counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative download counts to daily downloads, handling counter resets."""
    return growth.daily_increase(
        current_points(_load_points(spark, data_dir, "pulls"))
    ).drop("field")


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week growth in downloads, stars and members, with a four-week average."""
    return growth.weekly_growth(_load_points(spark, data_dir, *CUMULATIVE_FIELDS))


def growth_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with anomalously high or low growth in each series."""
    return growth.growth_spikes(_load_points(spark, data_dir, *CUMULATIVE_FIELDS))


def pulls_stars_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily gains in image pulls and repository stars for each org."""
    log = Inputs(spark, data_dir).points.where(col("host") == DEFAULT_HOST)
    pulls_filter = projects.platform_field_filter("dockerhub", "pulls")
    stars_filter = projects.platform_field_filter("github", "stars")
    return growth.gain_correlation(log, pulls_filter, stars_filter)


def project_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each project's latest metrics across all platforms."""
    inputs = Inputs(spark, data_dir)
    return projects.scorecard(inputs.points, inputs.org_map, DEFAULT_HOST)


def chat_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active and banned users per chat server and week."""
    return projects.chat_engagement(Inputs(spark, data_dir).points)


def link_org_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants and former names of each project."""
    inputs = Inputs(spark, data_dir)
    return linking.link_names(inputs.org_map, inputs.targets)


def robust_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust daily growth trend to each cumulative counter."""
    closes = daily_closes(_load_points(spark, data_dir, *CUMULATIVE_FIELDS))
    return trends.fit_robust_trends(closes, origin=date(2024, 1, 1))


def adoption_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points by segmenting each download series into phases of steady growth."""
    gains = daily_gains(daily_closes(_load_points(spark, data_dir, "pulls")))
    return trends.detect_growth_phases(gains).drop("field")


def forecast_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual values for each download counter over the held-out week."""
    log = _load_points(spark, data_dir, "pulls")
    out = scratch_folder(spark, "forecast")
    scored = training.backtest_forecast(log, HELD_OUT_WEEK.date(), out.path)
    return scored.select(*SERIES, "day", "baseline", "actual", "forecast")


def cluster_adoption_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster operating systems by the shape of their weekly usage curve, regardless of scale."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "clusters")
    return training.cluster_usage_curves(inputs.countme, out.path).drop("curve")


def estimate_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each forum's active users, including for polls where the count was withheld."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "activity")
    forum_points = inputs.points.where(col("platform") == "reddit")
    return training.estimate_active_users(forum_points, HELD_OUT_WEEK, out.path)
