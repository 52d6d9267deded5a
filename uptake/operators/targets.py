"""Build requests for targets, detect stale targets and report fetch health."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    octet_length,
    replace,
    split,
    struct,
    transform,
    when,
)

from uptake.functions.periods import DAY, to_utc_date, timestamp_literal
from uptake.operators.distribution import join_lookup

# Each source's public URL template, and whether its requests send a user agent and a bearer token.
DEFAULT_ENDPOINTS = (
    ("dockerhub", "https://hub.docker.com/v2/repositories/{org}/{item}/", False, False),
    ("vagrantup", "https://app.vagrantup.com/api/v1/user/{org}/", False, False),
    ("github", "https://api.github.com/repos/{org}/{item}", True, False),
    ("reddit", "https://www.reddit.com/r/{org}/about.json", True, False),
    ("mattermost", "https://{item}/api/v4/analytics/old?name=standard", False, True),
    ("distrowatch", "https://distrowatch.com/index.php?dataspan=1", False, False),
)


def search_pattern() -> Column:
    """Return a target's `query`, falling back to `org` when it is null or empty."""
    return coalesce(nullif(col("query"), lit("")), col("org"))


def fetch_succeeded() -> Column:
    """Return whether a snapshot has a 2xx status and no error. Never null."""
    status = col("status")
    return status.isNotNull() & status.between(200, 299) & col("error").isNull()


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each target's latest snapshot, breaking ties by highest `snapshot_id`."""
    sort_columns = ["fetched_at", "snapshot_id"]
    extra_columns = [
        name for name in snapshots.columns if name not in ("target_id", *sort_columns)
    ]
    latest = F.max(struct(*sort_columns, *extra_columns)).alias("latest")
    return snapshots.groupBy("target_id").agg(latest).select("target_id", "latest.*")


def with_default_endpoints(
    spark: SparkSession, endpoints: DataFrame | None = None
) -> DataFrame:
    """Return `endpoints` plus the defaults for any sources it does not override."""
    columns = ["source", "url_template", "sends_agent", "needs_token"]
    defaults = spark.createDataFrame(pa.table(list(zip(*DEFAULT_ENDPOINTS)), columns))
    if endpoints is None:
        return defaults
    overrides = endpoints.where(
        col("source").isin([row[0] for row in DEFAULT_ENDPOINTS])
    )
    overridden_sources = [
        row.source for row in overrides.select("source").distinct().collect()
    ]
    return endpoints.unionByName(
        defaults.where(~col("source").isin(overridden_sources))
    )


def build_requests(targets: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Build one request per target of a polled source; `url` is null if a placeholder has no value.

    `token_name` is the item whose token the request must send, or null if no token is required.
    """
    template = col("url_template")
    has_missing_value = (template.contains("{org}") & col("org").isNull()) | (
        template.contains("{item}") & col("item").isNull()
    )
    # Split first so that substituted values are not themselves searched for placeholders.
    url_parts = transform(
        split(template, r"\{org\}"),
        lambda part: replace(part, lit("{item}"), coalesce("item", lit(""))),
    )
    url = call_function("array_join", url_parts, coalesce("org", lit("")))
    token_name = when(col("needs_token"), coalesce("item", lit(""))).alias("token_name")
    return join_lookup(targets, endpoints, "source", "target_id", "inner").select(
        "target_id",
        when(~has_missing_value, url).alias("url"),
        "sends_agent",
        token_name,
    )


def stale_targets(
    targets: DataFrame,
    snapshots: DataFrame,
    run_time: datetime,
    max_age: timedelta = DAY,
) -> DataFrame:
    """Return targets whose latest successful snapshot is missing, empty or older than `max_age`."""
    latest_successful = latest_snapshots(
        snapshots.where(
            fetch_succeeded() & (col("fetched_at") <= timestamp_literal(run_time))
        ).select(
            "target_id", "fetched_at", "snapshot_id", octet_length("body").alias("size")
        )
    )
    reason = (
        when(col("snapshot_id").isNull(), "missing")
        .when(coalesce("size", lit(0)) == 0, "empty")
        .when(col("fetched_at") < timestamp_literal(run_time - max_age), "outdated")
    )
    return (
        targets.join(latest_successful, "target_id", "left")
        .select(
            "target_id", "source", reason.alias("reason"), "snapshot_id", "fetched_at"
        )
        .where(col("reason").isNotNull())
    )


def fetch_health(snapshots: DataFrame, targets: DataFrame) -> DataFrame:
    """Summarize fetches by source, day and outcome: an error or an HTTP status class like 2xx."""
    is_error = col("error").isNotNull() | col("status").isNull()
    status_class = concat((col("status") / 100).cast("int").cast("string"), lit("xx"))
    by_target = snapshots.groupBy(
        "target_id",
        to_utc_date("fetched_at").alias("day"),
        when(is_error, "error").otherwise(status_class).alias("outcome"),
    ).agg(
        count("*").alias("n_fetches"), F.sum(octet_length("body")).alias("body_bytes")
    )
    total_fetches = F.sum("n_fetches").over(Window.partitionBy("source", "day"))
    return (
        by_target.join(targets.select("target_id", "source"), "target_id", "left")
        .groupBy("source", "day", "outcome")
        .agg(
            F.sum("n_fetches").alias("n_fetches"),
            count("*").alias("n_targets"),
            coalesce(F.sum("body_bytes"), lit(0)).alias("body_bytes"),
        )
        .withColumn("share", col("n_fetches") / total_fetches)
    )
