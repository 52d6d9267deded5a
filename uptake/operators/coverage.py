"""Reconcile the target list against the stored series."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from uptake.functions.periods import timestamp_literal
from uptake.operators.distribution import null_safe_join, join_lookup, materialize
from uptake.schemas import TOPIC_TAGS

TAG_SET = ("measurement", *TOPIC_TAGS)

# Chat targets match on the platform tag, which holds the server name. Other sources map to
# (measurement, tag holding the target's item). With no tag, a target matches all series of its org.
CHAT_SOURCE = "mattermost"
CHAT_MEASUREMENT = "social"
SOURCE_MATCH_RULES = {
    "dockerhub": ("usage", "image"),
    "vagrantup": ("usage", "image"),
    "epel": ("usage", None),
    "github": ("social", "repo"),
    "reddit": ("social", None),
    "distrowatch": ("social", None),
}


def target_coverage(
    targets: DataFrame, log: DataFrame, now: datetime, stale_after: timedelta
) -> DataFrame:
    """Return one row per target and matching tag set, across all hosts, with a `status`.

    A matched tag set is `silent` if its last poll was more than `stale_after` before `now`, and
    `live` otherwise. Unmatched tag sets are `unclaimed` and unmatched targets are `missing`.
    """
    poll_stats = log.groupBy(*TAG_SET).agg(
        count_distinct("ts").alias("n_polls"), F.max("ts").alias("last_ts")
    )
    tag_sets = materialize(
        poll_stats.withColumn("set_hash", F.hash(*TAG_SET)), "tag-sets"
    )
    keyed_tag_sets = tag_sets.withColumn(
        "claim", explode(array_compact(_tag_set_join_keys()))
    )
    target_keys = targets.select("target_id", _target_join_key().alias("claim"))

    status = when(
        col("last_ts") < timestamp_literal(now - stale_after), "silent"
    ).otherwise("live")
    matched = materialize(
        join_lookup(keyed_tag_sets, target_keys, "claim", "set_hash", "inner"), "claims"
    )
    unmatched_tag_sets = null_safe_join(
        tag_sets, matched.select(*TAG_SET).distinct(), TAG_SET, "left_anti"
    )
    unmatched_targets = target_keys.join(
        matched.select("target_id").distinct(), "target_id", "left_anti"
    )
    return (
        matched.withColumn("status", status)
        .unionByName(
            unmatched_tag_sets.withColumn("status", lit("unclaimed")),
            allowMissingColumns=True,
        )
        .unionByName(
            unmatched_targets.withColumn("status", lit("missing")),
            allowMissingColumns=True,
        )
        .select("target_id", *TAG_SET, "status", "n_polls", "last_ts")
        .fillna({"n_polls": 0})
    )


def _target_join_key() -> Column:
    source = col("source")
    join_key = when(source == CHAT_SOURCE, _build_join_key(CHAT_SOURCE, None, "item"))
    for name, (_, tag) in SOURCE_MATCH_RULES.items():
        join_key = join_key.when(
            source == name, _build_join_key(name, "org", tag and "item")
        )
    return join_key


def _tag_set_join_keys() -> Column:
    measurement = col("measurement")
    platform = col("platform")
    source_keys = (
        when(
            (platform == name) & (measurement == rule_measurement),
            _build_join_key(name, "org", tag),
        )
        for name, (rule_measurement, tag) in SOURCE_MATCH_RULES.items()
    )
    chat_key = when(
        measurement == CHAT_MEASUREMENT, _build_join_key(CHAT_SOURCE, None, "platform")
    )
    return array(coalesce(*source_keys), chat_key)


def _build_join_key(source: str, org_col: str | None, item_col: str | None) -> Column:
    """Build a (source, org, item) key. A null in either column gives a null key, which never joins."""
    org, item = (col(name) if name else lit("") for name in (org_col, item_col))
    key = struct(lit(source).alias("source"), org.alias("org"), item.alias("item"))
    return when(org.isNotNull() & item.isNotNull(), key)
