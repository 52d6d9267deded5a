"""Project-level reports that aggregate metrics across series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, max_by, try_divide, when

from uptake.functions.periods import to_utc_date, week_start
from uptake.operators.collectors import CHATS
from uptake.operators.reshape import pivot_fields
from uptake.operators.series import recency_key
from uptake.operators.usage import ALL_VERSIONS
from uptake.schemas import series_key


def platform_field_filter(platform: str, field: str) -> Column:
    """Return a predicate matching the given platform and field."""
    return (col("platform") == platform) & (col("field") == field)


def scorecard(log: DataFrame, org_map: DataFrame, host: str) -> DataFrame:
    """Return each project's latest metrics across all platforms, as recorded by `host`.

    Orgs are mapped to projects through `org_map`, falling back to the lowercased org name.
    Series are aggregated by org before the join, so an org with many series does not skew it.
    """
    metric_specs = {
        "image_pulls": (platform_field_filter("dockerhub", "pulls"), F.sum),
        "box_pulls": (platform_field_filter("vagrantup", "pulls"), F.sum),
        "repo_stars": (platform_field_filter("github", "stars"), F.sum),
        "members": (platform_field_filter("reddit", "total_users"), F.sum),
        "weekly_hits": (
            platform_field_filter("epel", "hits") & (col("image") == ALL_VERSIONS),
            F.sum,
        ),
        "best_rank": (platform_field_filter("distrowatch", "rank"), F.min),
    }
    latest_aggs = [
        max_by("value", when(predicate, recency_key())).alias(name)
        for name, (predicate, _) in metric_specs.items()
    ]
    rollup_aggs = [
        agg_func(name).alias(name) for name, (_, agg_func) in metric_specs.items()
    ]
    return (
        log.where((col("host") == host) & col("org").isNotNull())
        .groupBy(*series_key(log))
        .agg(*latest_aggs)
        .groupBy("org")
        .agg(count("*").alias("n_series"), *rollup_aggs)
        .join(org_map, "org", "left")
        .groupBy(coalesce("project", lower("org")).alias("project"))
        .agg(F.sum("n_series").alias("n_series"), *rollup_aggs)
    )


def chat_engagement(log: DataFrame) -> DataFrame:
    """Compute weekly active and banned user ratios for each chat server.

    Only each day's latest complete poll is used, so frequent polling carries no extra weight.
    """
    key = series_key(log)
    counter_fields = list(CHATS.counters.values())
    server_log = log.where(
        (col("measurement") == "social")
        & col("platform").isNotNull()
        & col("org").isNull()
    )

    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(F.sum(numerator), F.sum(denominator))

    return (
        pivot_fields(server_log, counter_fields)
        .dropna(subset=counter_fields)
        .groupBy(*key, week_start("ts").alias("week_start"), to_utc_date("ts"))
        .agg(*(max_by(name, "ts").alias(name) for name in counter_fields))
        .groupBy(*key, "week_start")
        .agg(
            count("*").cast("int").alias("n_days"),
            ratio("active_users", "monthly_active_users").alias("stickiness"),
            ratio("monthly_active_users", "total_users").alias("active_share"),
            ratio("banned_users", "total_users").alias("banned_share"),
        )
    )
