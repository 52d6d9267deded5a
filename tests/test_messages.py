"""Tests for message decoding and feed audits. Malformed payloads are synthetic."""

import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest

from tests.support import (
    MONDAY,
    assert_same_rows,
    timestamp_at,
    make_feed,
    make_payload,
    physical_plan,
    collect_rows,
)
from uptake.functions.topics import SUBSCRIPTIONS, Subscription
from uptake.operators import conversions, feed_audit, messages
from uptake.operators.messages import DecodingConfig
from uptake.operators.series import current_points, preview_merge
from uptake.plans import ingest
from uptake.schemas import TOPIC_TAGS
from uptake.sources.inputs import Inputs
from uptake.sources.tables import Table

TOPIC = "stats/usage/dockerhub/acme/base"
UNTAGGED = (None,) * 4


def test_topics_are_routed_and_tagged(spark):
    expected = {
        "stats/usage/epel/acme/all": ("usage", "epel", "acme", "all", None),
        "stats/social/chat.example.org": (
            "social",
            "chat.example.org",
            None,
            None,
            None,
        ),
        "stats/social/github": ("social", "github", None, None, None),
        "stats/social/reddit/Acme": ("social", "reddit", "Acme", None, None),
        "stats/social/github/Acme/deploy": ("social", "github", "Acme", None, "deploy"),
        "stats/social/chat.example.org:8065": ("social", *UNTAGGED),
        "stats/social/": ("social", *UNTAGGED),
        "stats/usage/epel//8": ("usage", *UNTAGGED),
        "stats/usage/epel/acmé/8": ("usage", *UNTAGGED),
        "stats/usage/epel/acme/8\n": ("usage", *UNTAGGED),
        **dict.fromkeys(
            [
                "stats/social/foo/bar",
                "stats/usage/epel/acme",
                "Stats/social/a",
                f"{TOPIC}/",
                "",
            ],
            (None, *UNTAGGED),
        ),
    }
    routed_df = messages.route(make_feed(spark, [(topic, None) for topic in expected]))
    actual = collect_rows(routed_df, "topic", "measurement", *TOPIC_TAGS)
    assert {row[0]: row[1:] for row in actual} == expected


def test_every_message_yields_points_or_rejection_reason(spark):
    cases = [
        (
            make_payload(
                MONDAY, a=1, b="7", c=True, d=None, e=[1], f={"g": 1}, **{"": -2.5}
            ),
            None,
        ),
        ('{"a":"x","a":4,"ts":1,"ts":"2024-01-01T00:00:00Z"}', None),
        (make_payload(MONDAY, note="7"), "no_fields"),
        ('{"a":1,"ts":1704067200}', "bad_time"),
        ('{"a":1,"ts":["2024-01-01T00:00:00Z"]}', "bad_time"),
        ("{}", "bad_time"),
        ('{"a":1,"b":-1e999,"ts":"2024-01-01T00:00:00Z"}', "out_of_range"),
        *(
            (payload, "bad_json")
            for payload in (None, "", "null", "[]", "7", "{bad", "{'a':1}")
        ),
    ]
    decoded_df = messages.decode(
        make_feed(spark, [(TOPIC, payload) for payload, _ in cases])
    )
    assert [reason for _, reason in collect_rows(decoded_df, "seq", "reason")] == [
        c[1] for c in cases
    ]
    points = collect_rows(messages.to_points(decoded_df), "seq", "field", "value")
    assert points == [(1, "", -2.5), (1, "a", 1), (2, "a", 4)]


def test_decode_parses_json_once_without_shuffle_or_python_udf(spark, data_dir):
    feed_df = Inputs(spark, data_dir).messages
    plan = physical_plan(messages.to_points(messages.decode(feed_df)))
    assert (
        plan.count("parseJson") == 1 and "Exchange" not in plan and "Python" not in plan
    )


def test_constant_tags_cannot_collide_with_column_names():
    with pytest.raises(ValueError, match="value"):
        DecodingConfig(tags={"Value": "x"})


def test_incremental_ingest_appends_only_new_rows(spark, tmp_path):
    records = [
        (TOPIC, make_payload(MONDAY, a=1)),
        (TOPIC, "{"),
        ("stats/social/", make_payload(MONDAY, a=2)),
    ]
    output_dirs = (tmp_path / "store", tmp_path / "rejects")
    config = DecodingConfig("h", {"env": "test"})
    ingest.ingest(make_feed(spark, records), *output_dirs, config)
    store = ingest.ingest(
        make_feed(spark, [*records, records[0]]), *output_dirs, config
    )
    assert collect_rows(store.points(), "seq", "host", "env") == [
        (n, "h", "test") for n in (1, 3, 4)
    ]
    assert collect_rows(Table(spark, output_dirs[1]).read(), "seq", "reason") == [
        (2, "bad_json")
    ]


def test_merge_backlog_upserts_by_field_regardless_of_sequence_number(spark, tmp_path):
    output_dirs = tmp_path / "store", tmp_path / "rejects"
    initial_df = make_feed(
        spark, [(TOPIC, make_payload(MONDAY, a=1, b=2, c=3))], first_seq=1000
    )
    backlog_df = make_feed(
        spark,
        [
            (TOPIC, make_payload(MONDAY, a=7, d=4)),
            (TOPIC, make_payload(MONDAY, a=8, b=2)),
        ],
    )
    store = ingest.ingest(initial_df, *output_dirs)
    before_df = store.points()
    backlog_write = ingest.merge_backlog(backlog_df, *output_dirs)
    ingest.merge_backlog(backlog_df, *output_dirs)
    merge_preview = collect_rows(
        preview_merge(before_df, store.log(backlog_write)),
        "field",
        "value",
        "old_value",
        "outcome",
    )
    assert merge_preview == [
        ("a", 8, 1, "updated"),
        ("b", 2, 2, "unchanged"),
        ("c", 3, 3, "kept"),
        ("d", 4, None, "inserted"),
    ]
    assert collect_rows(current_points(store.points()), "field", "value") == [
        row[:2] for row in merge_preview
    ]


def test_quarantined_messages_can_be_replayed(spark, tmp_path):
    feed_df = make_feed(
        spark, [("stats/social/forum/acme", make_payload(MONDAY, a=1)), (TOPIC, "{")]
    )
    quarantine = ingest.quarantine_messages(feed_df, tmp_path / "rejects")
    extended_subscriptions = (
        *SUBSCRIPTIONS,
        Subscription("stats/social/forum/+", "social", ("platform", "org")),
    )
    store = ingest.replay_quarantine(
        spark,
        tmp_path / "rejects",
        tmp_path / "store",
        DecodingConfig(subscriptions=extended_subscriptions),
    )
    assert collect_rows(store.points(), "platform", "org", "value") == [
        ("forum", "acme", 1)
    ]
    assert collect_rows(quarantine.read(), "seq", "reason") == [(2, "bad_json")]


def test_json_members_are_cast_exactly(spark):
    expected = {
        "1.5e3": (1500, 1500, 1500, True, "1500"),
        "-2.50": (-2.5, -2, None, True, "-2.5"),
        "0.0": (0, 0, 0, False, "0"),
        "0.00000001": (1e-8, 0, 0, True, "0.00000001"),
        '"-0.5"': (-0.5, 0, 0, True, "-0.5"),
        str(2**63 - 1): (2.0**63, 2**63 - 1, Decimal(2**63 - 1), True, str(2**63 - 1)),
        str(2**64 - 1): (2.0**64, None, Decimal(2**64 - 1), True, str(2**64 - 1)),
        str(2**64): (2.0**64, None, None, True, str(2**64)),
        "true": (1, 1, 1, True, "true"),
        '"FALSE"': (None, None, None, False, "FALSE"),
        '" 7"': (None, None, None, None, " 7"),
        '"1e3"': (None, None, None, None, "1e3"),
    }
    json_values = [*expected, "null", "[1]"]
    feed_df = make_feed(
        spark, [("any", f'{{"count": {text}, "other": 1}}') for text in json_values]
    )
    actual = collect_rows(conversions.cast_members(feed_df, ["c*"]))
    assert [row[2:] for row in actual] == list(expected.values())


def test_delivery_audit_matches_sequential_reference(spark):
    rng = random.Random(3)
    time_offsets = [
        rng.choice([-200_000, -3601, -3600, 0, 70_000]) + rng.randint(0, 3)
        for _ in range(200)
    ]
    events = [
        (f"stats/social/{min(rng.randint(0, 40), 20)}", seconds)
        for seconds in time_offsets
    ]
    lags_by_topic = defaultdict(list)
    for topic, seconds in events:
        lags_by_topic[topic].append(-seconds)
    expected = [
        (
            topic,
            len(lags),
            len(lags) - len(set(lags)),
            sum(lag > min(lags[: i + 1]) for i, lag in enumerate(lags)),
            sum(lag > 3600 for lag in lags),
            float(median(lags)),
            max(lags),
        )
        for topic, lags in lags_by_topic.items()
    ]
    feed_df = make_feed(
        spark,
        [
            (topic, make_payload(timestamp_at(seconds), a=1))
            for topic, seconds in events
        ],
    )
    assert_same_rows(collect_rows(feed_audit.delivery_audit(feed_df)), expected)
