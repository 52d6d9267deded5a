"""Package repository usage metrics computed from the weekly countme table.

Hits are pre-aggregated by OS name before any join, and targets with the same pattern share one
aggregate. This prevents join fan-out on very common names and very broad patterns.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    format_string,
    grouping,
    lag,
    lit,
    lower,
    raise_error,
    regexp_extract,
    struct,
    try_divide,
    when,
)

from uptake.functions import text
from uptake.functions.periods import (
    FIRST_MONDAY,
    truncate_to_seconds,
    timestamp_literal,
)
from uptake.operators.distribution import join_lookup, materialize
from uptake.operators.targets import search_pattern
from uptake.operators.wildcards import match_wildcards

# Source name and topic template for usage targets, and the regex for release repository tags.
SOURCE = "epel"
TOPIC = "stats/usage/epel/{org}/{version}"
RELEASE_TAG_PATTERN = r"\Aepel-([0-9]+)\z"

ALL_VERSIONS = "all"


def usage_targets(targets: DataFrame) -> DataFrame:
    """Return the `target_id`, `org` and OS name wildcard `pattern` of each usage target."""
    tracked_targets = targets.where((col("source") == SOURCE) & col("org").isNotNull())
    return tracked_targets.select("target_id", "org", search_pattern().alias("pattern"))


def latest_weeks(countme: DataFrame, num_weeks: int = 1) -> DataFrame:
    """Filter to the latest `num_weeks` weeks of the whole table.

    Apply this before other filters so that a system with no rows this week does not get stale data.
    The latest week number is collected first to enable partition pruning and row group skipping.
    """
    max_week = countme.agg(F.max("weeknum")).first()[0] or 0
    return countme.where(col("weeknum") > max_week - num_weeks)


def release_repos(countme: DataFrame) -> DataFrame:
    """Filter to release repositories, excluding testing, modular and other tags."""
    return countme.where(col("repo_tag").rlike(RELEASE_TAG_PATTERN))


def with_version(df: DataFrame) -> DataFrame:
    """Add `version`, the digits extracted verbatim from a release tag. Other tags raise an error."""
    version = regexp_extract("repo_tag", RELEASE_TAG_PATTERN, 1)
    error_message = format_string("no version in repository tag %s", "repo_tag")
    return df.withColumn(
        "version", when(version != "", version).otherwise(raise_error(error_message))
    )


def total_hits() -> Column:
    """Sum `hits`, treating null as 0."""
    return coalesce(F.sum("hits"), lit(0)).alias("hits")


def hits_by_target(
    countme: DataFrame, targets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum `hits` per usage target for each observed combination of `group_cols`."""
    name_hits = countme.groupBy(col("os_name").alias("name"), *group_cols).agg(
        total_hits()
    )
    name_hits = materialize(name_hits, "hits-by-name")
    pattern_hits = (
        name_hits.join(match_wildcards(targets, name_hits), "name")
        .groupBy("pattern", *group_cols)
        .agg(total_hits())
    )
    return targets.join(pattern_hits, "pattern").select(
        "target_id", "org", *group_cols, "hits"
    )


def with_total(version_hits: DataFrame, expected_keys: DataFrame) -> DataFrame:
    """Add an 'all' row for each of `expected_keys` with its total across versions, or 0 if none."""
    key_cols = expected_keys.columns
    exploded_hits = version_hits.select(
        *key_cols, explode(array("version", lit(ALL_VERSIONS))).alias("version"), "hits"
    )
    zero_totals = expected_keys.withColumns(
        {"version": lit(ALL_VERSIONS), "hits": lit(0)}
    )
    return (
        exploded_hits.unionByName(zero_totals)
        .groupBy(*key_cols, "version")
        .agg(total_hits())
    )


def latest_week_hits(
    countme: DataFrame, targets: DataFrame, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Return the latest week's hits by target, release repository and any extra `dimensions`."""
    latest = release_repos(latest_weeks(countme))
    return with_version(
        hits_by_target(latest, usage_targets(targets), ["repo_tag", *dimensions])
    )


def weekly_usage(
    countme: DataFrame, targets: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the latest week's hits per target, by version and in total, ready to publish.

    `ts` is the run time rather than the week, so runs over the same week emit the same value.
    """
    expected_keys = usage_targets(targets).drop("pattern")
    return with_total(latest_week_hits(countme, targets), expected_keys).withColumns(
        {
            "topic": text.render_template(TOPIC),
            "ts": truncate_to_seconds(timestamp_literal(run_time)),
        }
    )


def usage_history(countme: DataFrame, targets: DataFrame) -> DataFrame:
    """Return weekly hits per target and version, with share and week-over-week change."""
    tracked_targets = usage_targets(targets)
    valid_rows = countme.where(col("weeknum").isNotNull())
    version_hits = with_version(
        hits_by_target(
            release_repos(valid_rows), tracked_targets, ["weeknum", "repo_tag"]
        )
    )
    # This list is bounded by the number of distinct weeks, regardless of table size.
    weeks = (
        valid_rows.select("weeknum").distinct().agg(collect_list("weeknum")).scalar()
    )
    expected_keys = tracked_targets.withColumn("weeks", weeks).select(
        "target_id", "org", explode("weeks").alias("weeknum")
    )
    weekly_total = F.max(when(col("version") == ALL_VERSIONS, col("hits"))).over(
        Window.partitionBy("target_id", "weeknum")
    )
    return with_total(version_hits, expected_keys).select(
        "target_id",
        "org",
        "weeknum",
        date_add(lit(FIRST_MONDAY.date()), col("weeknum") * 7).alias("week_start"),
        "version",
        "hits",
        try_divide("hits", weekly_total).alias("share"),
        (col("hits") - _previous_week_value("hits", ["target_id", "version"])).alias(
            "hits_change"
        ),
    )


def usage_breakdown(countme: DataFrame, targets: DataFrame) -> DataFrame:
    """Aggregate the latest week's hits by version, architecture and age, with all subtotals.

    `grain` holds a letter for each dimension the row is grouped by and a dash for the others.
    It distinguishes subtotal rows from actual null dimension values.
    """
    dim_codes = {"version": "v", "arch": "a", "age": "s"}
    grain = concat(
        *(
            when(grouping(dim) == 0, code).otherwise("-")
            for dim, code in dim_codes.items()
        )
    )
    grouping_sets = [["target_id"]]
    for dim in dim_codes:
        grouping_sets += [[*grouping_set, dim] for grouping_set in grouping_sets]
    return (
        latest_week_hits(countme, targets, ["os_arch", "sys_age"])
        .withColumnsRenamed({"os_arch": "arch", "sys_age": "age"})
        .groupingSets(grouping_sets, "target_id", *dim_codes)
        .agg(grain.alias("grain"), total_hits())
        .select("target_id", "grain", *dim_codes, "hits")
    )


def matched_names(countme: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the OS names matching each target's pattern, with the number of targets per name."""
    tracked_targets = usage_targets(targets)
    name_stats = countme.groupBy(col("os_name").alias("name")).agg(
        total_hits(),
        F.min("weeknum").alias("first_week"),
        F.max("weeknum").alias("last_week"),
    )
    name_stats = materialize(name_stats, "reported-names")
    matches = materialize(match_wildcards(tracked_targets, name_stats), "matched-names")
    target_counts = (
        join_lookup(
            matches, tracked_targets.groupBy("pattern").count(), "pattern", "name"
        )
        .groupBy("name")
        .agg(F.sum("count").alias("n_targets"))
    )
    enriched_matches = matches.join(name_stats.join(target_counts, "name"), "name")
    return (
        join_lookup(enriched_matches, tracked_targets, "pattern", "name", "inner")
        .withColumnRenamed("name", "os_name")
        .select("target_id", "os_name", "hits", "first_week", "last_week", "n_targets")
    )


def summarise_weeks(countme: DataFrame) -> DataFrame:
    """Count rows, distinct names and hits per week and repository tag, to validate an import."""
    return countme.groupBy("weeknum", "repo_tag").agg(
        count("*").alias("n_rows"),
        count_distinct("os_name").alias("n_names"),
        F.sum("hits").alias("hits"),
    )


def weekly_system_hits(countme: DataFrame) -> DataFrame:
    """Sum release repository hits by `weeknum` and `system` (the trimmed, lowercased OS name)."""
    return (
        release_repos(countme)
        .withColumn("system", lower(text.trim(col("os_name"))))
        .where(col("weeknum").isNotNull() & (col("system") != ""))
        .groupBy("weeknum", "system")
        .agg(total_hits())
    )


def market_share(countme: DataFrame) -> DataFrame:
    """Compute each system's weekly share of hits, rank and week-over-week rank gain.

    The ranking window runs over each week's distinct hit totals rather than its systems. Since n
    distinct totals sum to at least n(n-1)/2, even a trillion hits means sorting under 1.5M rows.
    """
    system_hits = materialize(weekly_system_hits(countme), "system-hits")
    join_key = struct("weeknum", "hits").alias("total")
    week_window = Window.partitionBy("weeknum")
    rank_window = week_window.orderBy(desc("hits")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        system_hits.groupBy("weeknum", "hits")
        .count()
        .select(
            join_key,
            try_divide(
                "hits", F.sum(col("hits") * col("count")).over(week_window)
            ).alias("share"),
            (coalesce(F.sum("count").over(rank_window), lit(0)) + 1)
            .cast("int")
            .alias("rank"),
        )
    )
    rank_gain = _previous_week_value("rank", ["system"]) - col("rank")
    return join_lookup(
        system_hits.select("*", join_key), ranks, "total", "system"
    ).select("weeknum", "system", "hits", "share", "rank", rank_gain.alias("rank_gain"))


def _previous_week_value(column: str, key_cols: Sequence[str]) -> Column:
    """Return the column's value for the previous week, or null if that week has no row."""
    window = Window.partitionBy(*key_cols).orderBy("weeknum")
    is_consecutive = lag("weeknum").over(window) == col("weeknum") - 1
    return when(is_consecutive, lag(column).over(window))
