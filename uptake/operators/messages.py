"""Encode counters as messages, and decode messages into metrics and points.

All transformations are stateless, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from math import inf
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    create_map,
    explode,
    get,
    lit,
    map_concat,
    map_filter,
    map_values,
    octet_length,
    sha2,
    size,
    split,
    to_json,
    try_element_at,
    unhex,
    when,
)

from uptake.functions import strict_json, topics
from uptake.functions.periods import format_message_time, parse_message_time
from uptake.functions.topics import SUBSCRIPTIONS, Subscription
from uptake.operators.distribution import evaluate_once
from uptake.schemas import MESSAGE_COLUMNS, SERIES, TOPIC_TAGS

DEFAULT_HOST = "collector.example"
TIME_MEMBER = "ts"

# Column names used by decoding and the store, which are not allowed as constant tag names.
RESERVED_NAMES = frozenset(
    [*SERIES, *MESSAGE_COLUMNS, "members", "fields", "reason", "field", "value", "ts"]
    + ["day", "write", "written", "overridden", "withdrawn", "slot"]
)


@dataclass(frozen=True)
class DecodingConfig:
    """Message decoding settings: host, constant tags, subscriptions and measurements to store."""

    host: str = DEFAULT_HOST
    tags: Mapping[str, str] = field(default_factory=dict)
    subscriptions: Sequence[Subscription] = SUBSCRIPTIONS
    stored_measurements: Collection[str] = ("usage", "social")

    def __post_init__(self) -> None:
        if conflicts := RESERVED_NAMES.intersection(name.lower() for name in self.tags):
            raise ValueError(
                f"these names cannot be constant tags: {sorted(conflicts)}"
            )

    @property
    def series(self) -> list[str]:
        """The columns that identify a decoded series."""
        return [*SERIES, *self.tags]


def encode_payloads(df: DataFrame) -> DataFrame:
    """Replace the `counters` map with a JSON `payload` of the non-null counters and the timestamp."""
    non_null_counters = map_filter("counters", lambda _, value: value.isNotNull())
    members = map_concat(
        non_null_counters.cast(strict_json.OBJECT_SCHEMA),
        create_map(lit(TIME_MEMBER), format_message_time("ts").cast("variant")),
    )
    return df.withColumn("payload", to_json(members)).drop("counters")


def route(
    messages: DataFrame, subscriptions: Sequence[Subscription] = SUBSCRIPTIONS
) -> DataFrame:
    """Add the `measurement` and tag columns derived from each `topic`.

    Unsubscribed topics get a null measurement. Subscribed topics with an empty level or an
    unsupported character keep their measurement but get no tags.
    """
    levels = col("_levels")
    index = col("_subscription")
    columns = {
        "measurement": get(lit([sub.measurement for sub in subscriptions]), index)
    }
    for tag in TOPIC_TAGS:
        positions = lit([sub.position_of(tag) for sub in subscriptions]).cast(
            "array<int>"
        )
        columns[tag] = when(
            col("_taggable"), try_element_at(levels, get(positions, index))
        )
    with_levels = evaluate_once(messages, _levels=split("topic", "/"))
    matched = evaluate_once(
        with_levels,
        _subscription=topics.find_subscription_index(levels, subscriptions),
        _taggable=col("topic").rlike(topics.TAGGABLE_TOPIC),
    )
    return matched.withColumns(columns).drop("_levels", "_subscription", "_taggable")


def filter_subscribed(
    messages: DataFrame, subscriptions: Sequence[Subscription] = SUBSCRIPTIONS
) -> DataFrame:
    """Return routed messages on subscribed topics. The prefix filter is pushed down to the scan."""
    prefixes = sorted({sub.pattern.partition("+")[0] for sub in subscriptions})
    candidates = messages.where(reduce(or_, map(col("topic").startswith, prefixes)))
    return route(candidates, subscriptions).where(col("measurement").isNotNull())


def with_members(messages: DataFrame) -> DataFrame:
    """Add `members`, the payload's top-level entries, or null if it is not a strict JSON object."""
    return _parse_payloads(messages, col("payload"))


def _parse_payloads(messages: DataFrame, payload: Column) -> DataFrame:
    return evaluate_once(
        messages, members=strict_json.parse(payload, strict_json.OBJECT_SCHEMA)
    )


def numeric_fields(number_type: str = "double") -> Column:
    """Return a map of all `members` that hold JSON numbers. Field names are not restricted."""
    numbers = map_filter("members", lambda _, value: strict_json.is_number(value))
    return numbers.cast(f"map<string, {number_type}>")


def event_time() -> Column:
    """Parse the event time from `members`; null if missing or not in the exact message format."""
    return parse_message_time(col("members")[TIME_MEMBER].cast("string"))


def with_constant_tags(metrics: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Add each tag as a literal column."""
    return metrics.withColumns({name: lit(value) for name, value in tags.items()})


def decode(messages: DataFrame, config: DecodingConfig = DecodingConfig()) -> DataFrame:
    """Add each message's series, `fields` and `ts`, and a rejection `reason` if it yields no point."""
    subscribed_payload = when(col("measurement").isNotNull(), col("payload"))
    parsed = _parse_payloads(route(messages, config.subscriptions), subscribed_payload)
    reason = (
        when(col("measurement").isNull(), "unsubscribed")
        .when(col("members").isNull(), "bad_json")
        .when(col("ts").isNull(), "bad_time")
        .when(size("fields") == 0, "no_fields")
        .when(arrays_overlap(map_values("fields"), lit([inf, -inf])), "out_of_range")
    )
    return (
        evaluate_once(parsed, fields=numeric_fields(), ts=event_time())
        .transform(with_constant_tags, {"host": config.host, **config.tags})
        .withColumn("reason", reason)
        .drop("members")
    )


def clear_accepted_raw_text(decoded: DataFrame) -> DataFrame:
    """Null out the topic and payload of accepted messages to make decoded rows cheaper to cache."""
    is_rejected = col("reason").isNotNull()
    return decoded.withColumns(
        {name: when(is_rejected, col(name)) for name in ("topic", "payload")}
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return valid metrics: decoded messages with a series, a timestamp and at least one field."""
    return decoded.where(col("reason").isNull()).drop("reason")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return rejected messages with their `reason`, otherwise unchanged so they can be replayed."""
    return decoded.where(col("reason").isNotNull()).select(*MESSAGE_COLUMNS, "reason")


def select_stored_metrics(
    metrics: DataFrame, config: DecodingConfig = DecodingConfig()
) -> DataFrame:
    """Select metrics of the stored measurements, dropping the topic as it is not in the series key."""
    stored_metrics = metrics.where(col("measurement").isin(*config.stored_measurements))
    return stored_metrics.select(*config.series, "fields", "ts", "seq")


def to_points(
    decoded: DataFrame, config: DecodingConfig = DecodingConfig()
) -> DataFrame:
    """Explode decoded messages into the points to store, one per metric and field."""
    return select_stored_metrics(filter_accepted(decoded), config).select(
        *config.series, explode("fields").alias("field", "value"), "ts", "seq"
    )


def message_digest() -> Column:
    """Return a 32-byte SHA-256 digest of the topic and payload, identical across redeliveries."""
    text = concat_ws(":", octet_length("topic").cast("string"), "topic", "payload")
    return unhex(sha2(text, 256))
