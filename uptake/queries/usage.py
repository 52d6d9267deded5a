"""Queries on the weekly hits of package repositories."""

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import usage
from uptake.plans import collect, maintenance
from uptake.queries.settings import RUN_TIME
from uptake.sources.filesystem import scratch_folder
from uptake.sources.inputs import Inputs


def weekly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest week's hits for each tracked OS, by major version and in total."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "weekly-usage")
    run = collect.collect(
        inputs, RUN_TIME, out / "feed", out / "quarantine", [usage.SOURCE]
    )
    return run.weekly_usage


def match_os_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the OS names matching each target's pattern and identify overlapping matches."""
    inputs = Inputs(spark, data_dir)
    return usage.matched_names(inputs.countme, inputs.targets)


def filter_release_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter hit records to release repositories."""
    return usage.release_repos(Inputs(spark, data_dir).countme)


def latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter hit records to the latest week."""
    return usage.latest_weeks(Inputs(spark, data_dir).countme)


def hits_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest week's hits by tracked OS and release repository."""
    inputs = Inputs(spark, data_dir)
    return usage.latest_week_hits(inputs.countme, inputs.targets).drop("version")


def repo_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the major version to each hit record from a release repository."""
    return usage.with_version(filter_release_repos(spark, data_dir))


def hits_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's hits per tracked OS, by version and in total, without publishing."""
    inputs = Inputs(spark, data_dir)
    return usage.weekly_usage(inputs.countme, inputs.targets, RUN_TIME).drop(
        "topic", "ts"
    )


def weekly_usage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill weekly hits by tracked OS and version, with share and week-over-week change."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "usage-history")
    return maintenance.backfill_usage(
        inputs.countme, inputs.targets, out / "history"
    ).read()


def usage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest hits by version, architecture and system age, with all subtotals."""
    inputs = Inputs(spark, data_dir)
    return usage.usage_breakdown(inputs.countme, inputs.targets)


def os_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reported operating systems by their share of each week's hits."""
    return usage.market_share(Inputs(spark, data_dir).countme)
