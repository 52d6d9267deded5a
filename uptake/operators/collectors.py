"""Collectors that parse each source's fetched responses and extract their counters.

Every snapshot produces exactly one outcome: either counters with a topic and timestamp, or a
rejection reason, so a bad response never fails the batch. Only ranking pages are parsed in Python.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    get,
    lit,
    map_from_arrays,
    sha2,
    to_json,
    transform,
    try_element_at,
    when,
)

from uptake.functions import ranking_page, strict_json
from uptake.functions.periods import truncate_to_seconds
from uptake.functions.strict_json import (
    ARRAY_SCHEMA,
    get_member,
    string_value,
    integer_value,
)
from uptake.functions.text import render_template
from uptake.operators.distribution import evaluate_once, join_lookup, materialize
from uptake.operators.targets import fetch_succeeded, search_pattern

BAD_TARGET = "bad_target"


class ParsedResponse(NamedTuple):
    """A response's rejection reason (`problem`, null if valid) and its counter values."""

    problem: Column
    values: list[Column]


@dataclass(frozen=True)
class Collector:
    """Parsing rules for one source. `counters` maps source names to published counter names."""

    source: str
    topic: str
    counters: Mapping[str, str]
    read: Callable[[list[str]], ParsedResponse]


def _is_json(opening_bracket: str) -> Column:
    return col("document").isNotNull() & col("body").rlike(rf"\A\s*\{opening_bracket}")


def _any_missing(members: Iterable[Column]) -> Column:
    return reduce(or_, (value.isNull() for value in members))


def _filter_by_name(elements: Column, name: Column) -> Column:
    return F.filter(
        elements, lambda element: string_value(get_member(element, "name")) == name
    )


def _read_object(keys: list[str]) -> ParsedResponse:
    """Read counters from top-level JSON members, all of which are required."""
    members = [get_member(col("document"), key) for key in keys]
    error = when(~_is_json("{"), "bad_body").when(_any_missing(members), "missing_key")
    return ParsedResponse(error, [integer_value(value) for value in members])


def _read_box(keys: list[str]) -> ParsedResponse:
    """Read counters from the first Vagrant box whose name matches the target."""
    box = get(
        _filter_by_name(
            get_member(col("document"), "boxes", ARRAY_SCHEMA), col("item")
        ),
        0,
    )
    members = [get_member(box, key) for key in keys]
    error = (
        when(~_is_json("{"), "bad_body")
        .when(box.isNull(), "not_found")
        .when(_any_missing(members), "missing_key")
    )
    return ParsedResponse(
        error, [transform(array(value), integer_value)[0] for value in members]
    )


def _read_community(keys: list[str]) -> ParsedResponse:
    """Read total and active user counts, ignoring the active count if it is flagged as fuzzed."""
    total, active, fuzzed = (
        get_member(col("document"), f"data.{key}")
        for key in (*keys, "accounts_active_is_fuzzed")
    )
    is_exact = to_json(fuzzed).isin("false", "null")
    has_missing_key = _any_missing([total, fuzzed]) | (is_exact & active.isNull())
    error = when(~_is_json("{"), "bad_body").when(has_missing_key, "missing_key")
    return ParsedResponse(
        error, [integer_value(total), when(is_exact, integer_value(active))]
    )


def _read_named_counters(names: list[str]) -> ParsedResponse:
    """Read an array of name/value pairs, keeping the last value per name and ignoring the rest."""
    entries = col("document").try_cast(ARRAY_SCHEMA)

    def is_incomplete(entry: Column) -> Column:
        name = get_member(entry, "name")
        return name.isNull() | (
            string_value(name).isin(names) & get_member(entry, "value").isNull()
        )

    def get_last_value(name: str) -> Column:
        values = transform(
            _filter_by_name(entries, lit(name)),
            lambda entry: integer_value(get_member(entry, "value")),
        )
        return try_element_at(values, lit(-1))

    has_missing_key = exists(entries, is_incomplete)
    error = when(~_is_json("["), "bad_body").when(has_missing_key, "missing_key")
    return ParsedResponse(error, [get_last_value(name) for name in names])


def _read_ranking(cells: list[str]) -> ParsedResponse:
    """Read the first matching entry's cells, with no fallback to later matches if it is invalid."""
    values = [col("winner")[cell] for cell in cells]
    error = when(col("winner").isNull(), "not_found").when(
        _any_missing(values), "bad_cell"
    )
    return ParsedResponse(error, values)


# Each source's topic template and its mapping from response fields to published counter names.
IMAGES = Collector(
    "dockerhub",
    "stats/usage/dockerhub/{org}/{item}",
    {"pull_count": "pulls", "star_count": "stars"},
    _read_object,
)
BOXES = Collector(
    "vagrantup", "stats/usage/vagrantup/{org}/{item}", {"downloads": "pulls"}, _read_box
)
REPOSITORIES = Collector(
    "github",
    "stats/social/github/{org}/{item}",
    {
        "forks": "forks",
        "open_issues_count": "open_issues",
        "stargazers_count": "stars",
        "subscribers_count": "subscribers",
    },
    _read_object,
)
COMMUNITIES = Collector(
    "reddit",
    "stats/social/reddit/{org}",
    {"subscribers": "total_users", "active_user_count": "active_users"},
    _read_community,
)
CHATS = Collector(
    "mattermost",
    "stats/social/{item}",
    {
        "unique_user_count": "total_users",
        "daily_active_users": "active_users",
        "monthly_active_users": "monthly_active_users",
        "inactive_user_count": "banned_users",
    },
    _read_named_counters,
)
RANKINGS = Collector(
    "distrowatch",
    "stats/social/distrowatch/{org}",
    {"rank": "rank", "hits": "hits"},
    _read_ranking,
)
COLLECTORS = (IMAGES, BOXES, REPOSITORIES, COMMUNITIES, CHATS, RANKINGS)


def extract_outcomes(
    snapshots: DataFrame,
    targets: DataFrame,
    collectors: Collection[Collector] = COLLECTORS,
) -> DataFrame:
    """Return each snapshot's outcome: `topic`, `ts` and a `counters` map, or `reason` and `body`.

    With a subset of collectors, only snapshots from their sources are processed. With all
    collectors, every snapshot gets an outcome, including those with an unknown target or source.
    """
    outcomes = []
    if json_collectors := [
        collector for collector in collectors if collector != RANKINGS
    ]:
        if all(collector in collectors for collector in COLLECTORS):
            joined = join_lookup(snapshots, targets, "target_id", "snapshot_id")
            joined = joined.where(~col("source").eqNullSafe(RANKINGS.source))
        else:
            joined = select_source_snapshots(snapshots, targets, *json_collectors)
        document = strict_json.parse(when(fetch_succeeded(), col("body")))
        outcomes.append(
            _evaluate_snapshots(
                evaluate_once(joined, document=document), json_collectors
            )
        )
    if RANKINGS in collectors:
        ranking_targets = targets.where(col("source") == RANKINGS.source)
        ranking_targets = ranking_targets.withColumn(
            "regex", ranking_page.name_regex(search_pattern())
        )
        joined = with_ranking_entries(
            select_source_snapshots(snapshots, ranking_targets, RANKINGS)
        )
        first_match = ranking_page.first_matching_entry(col("entries"), col("regex"))
        outcomes.append(
            _evaluate_snapshots(evaluate_once(joined, winner=first_match), [RANKINGS])
        )
    return reduce(DataFrame.union, outcomes)


def select_source_snapshots(
    snapshots: DataFrame, targets: DataFrame, *collectors: Collector
) -> DataFrame:
    """Inner join snapshots to the targets of the given collectors' sources."""
    source_targets = targets.where(
        col("source").isin([collector.source for collector in collectors])
    )
    return join_lookup(snapshots, source_targets, "target_id", "snapshot_id", "inner")


def with_ranking_entries(pages: DataFrame) -> DataFrame:
    """Add the ranking `entries` to successful snapshots, parsing each distinct body only once."""
    pages = pages.withColumn("digest", when(fetch_succeeded(), sha2("body", 256)))
    distinct_bodies = pages.select("digest", "body").dropna().distinct()
    parsed = distinct_bodies.select(
        "digest", ranking_page.parse_ranking_entries(col("body")).alias("entries")
    )
    return join_lookup(
        pages, materialize(parsed, "rankings"), "digest", "snapshot_id"
    ).drop("digest")


def _evaluate_snapshots(
    snapshots: DataFrame, collectors: Collection[Collector]
) -> DataFrame:
    """Validate snapshots and extract counters; requires a parsed `document` or `winner` column."""
    sources = [collector.source for collector in collectors]

    def select_by_source(expressions: Iterable[Column]) -> Column:
        pairs = zip(sources, expressions, strict=True)
        return coalesce(
            *(when(col("source") == source, value) for source, value in pairs)
        )

    responses = [collector.read(list(collector.counters)) for collector in collectors]
    reason = (
        when(col("topic").isNull(), BAD_TARGET)
        .when(~fetch_succeeded(), "fetch_failed")
        .otherwise(select_by_source(response.problem for response in responses))
    )
    counters = select_by_source(
        map_from_arrays(lit(list(collector.counters.values())), array(*response.values))
        for collector, response in zip(collectors, responses, strict=True)
    )
    snapshots = snapshots.withColumn(
        "topic",
        select_by_source(render_template(collector.topic) for collector in collectors),
    )
    return evaluate_once(snapshots, reason=reason).select(
        "snapshot_id",
        "target_id",
        "source",
        "topic",
        truncate_to_seconds("fetched_at").alias("ts"),
        when(col("reason").isNull(), counters).alias("counters"),
        "reason",
        when(col("reason").isNotNull(), col("body")).alias("body"),
    )


def filter_accepted(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes that have counters to publish."""
    return outcomes.where(col("reason").isNull()).drop("reason", "body")


def filter_rejected(outcomes: DataFrame) -> DataFrame:
    """Return the rejected snapshots with their rejection reason and response body."""
    return outcomes.where(col("reason").isNotNull()).select(
        "snapshot_id", "target_id", "source", "reason", "body"
    )


def to_observations(outcomes: DataFrame, *collectors: Collector) -> DataFrame:
    """Return the accepted outcomes of the given collectors, with one column per counter."""
    names = dict.fromkeys(
        name for collector in collectors for name in collector.counters.values()
    )
    counters = (col("counters")[name].alias(name) for name in names)
    return (
        filter_accepted(outcomes)
        .where(col("source").isin([collector.source for collector in collectors]))
        .select("snapshot_id", "target_id", "topic", *counters, "ts")
    )
