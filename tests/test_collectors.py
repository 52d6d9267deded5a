"""Tests for converting fetched responses into messages. All responses are synthetic."""

import json
from collections import Counter

import pytest

from tests.support import MONDAY, assert_same_rows, timestamp_at, collect_rows, table
from tests.test_ranking_page import make_ranking_table, make_html_row
from uptake import schemas
from uptake.operators import collectors, targets
from uptake.queries import collection
from uptake.sources.tables import Table

PAGE = make_ranking_table(
    make_html_row("KAcme", 2, 900),
    make_html_row("Acme", 3, 750),
    make_html_row("A &amp; B", 4, "n/a"),
    make_html_row("B", 5),
)
NO_USERS = dict.fromkeys(
    ["total_users", "active_users", "monthly_active_users", "banned_users"]
)


def make_community_response(**data):
    return json.dumps({"data": {"subscribers": 900, **data}})


def make_stats_response(*pairs):
    return json.dumps([{"name": name, "value": value} for name, value in pairs])


# Each case is (source, query, response body, expected counters or rejection reason).
CASES = [
    (
        "dockerhub",
        None,
        '{"pull_count":5e9,"star_count":12.0}',
        {"pulls": 5e9, "stars": 12},
    ),
    (
        "dockerhub",
        None,
        '{"pull_count":"5","star_count":null}',
        {"pulls": None, "stars": None},
    ),
    (
        "dockerhub",
        None,
        '{"pull_count":1,"star_count":2,"pull_count":3}',
        {"pulls": 3, "stars": 2},
    ),
    (
        "dockerhub",
        None,
        '{"pull_count":5,"x":{"star_count":1},"Star_count":1}',
        "missing_key",
    ),
    ("dockerhub", None, '[{"pull_count":5,"star_count":1}]', "bad_body"),
    ("dockerhub", None, '{"pull_count":5,"star_count":1}}', "bad_body"),
    ("dockerhub", None, None, "bad_body"),
    ("Dockerhub", None, '{"pull_count":5,"star_count":1}', "bad_target"),
    ("epel", None, "{}", "bad_target"),
    (
        "github",
        None,
        '{"forks":3,"stargazers_count":50,"subscribers_count":6}',
        "missing_key",
    ),
    (
        "vagrantup",
        None,
        '{"boxes":[7,null,{"name":8},{"name":"8","downloads":40},{"name":"8","downloads":99}]}',
        {"pulls": 40},
    ),
    (
        "vagrantup",
        None,
        '{"boxes":[{"name":"8"},{"name":"8","downloads":9}]}',
        "missing_key",
    ),
    ("vagrantup", None, '{"boxes":{"name":"8","downloads":9}}', "not_found"),
    ("vagrantup", None, "{}", "not_found"),
    *(
        (
            "reddit",
            None,
            make_community_response(
                accounts_active_is_fuzzed=is_fuzzed, active_user_count=17
            ),
            {"total_users": 900, "active_users": active_users},
        )
        for is_fuzzed, active_users in [
            (False, 17),
            (None, 17),
            (True, None),
            (0, None),
            ("false", None),
        ]
    ),
    ("reddit", None, make_community_response(active_user_count=17), "missing_key"),
    (
        "reddit",
        None,
        make_community_response(accounts_active_is_fuzzed=False),
        "missing_key",
    ),
    ("reddit", None, '{"data":[]}', "missing_key"),
    ("mattermost", None, "[]", NO_USERS),
    (
        "mattermost",
        None,
        make_stats_response(
            ("unique_user_count", 80), (None, 1), ("unique_user_count", 81.0)
        ),
        NO_USERS | {"total_users": 81},
    ),
    (
        "mattermost",
        None,
        make_stats_response(("daily_active_users", 8), ("daily_active_users", None)),
        NO_USERS,
    ),
    ("mattermost", None, '[{"name":"post_count"}]', NO_USERS),
    ("mattermost", None, '[{"name":"unique_user_count"}]', "missing_key"),
    ("mattermost", None, '[{"name":null},null]', "missing_key"),
    ("mattermost", None, "{}", "bad_body"),
    ("distrowatch", "", PAGE, {"rank": 2, "hits": 900}),
    ("distrowatch", "^ACME$", PAGE, {"rank": 3, "hits": 750}),
    ("distrowatch", "b$", PAGE, "bad_cell"),
    ("distrowatch", "acme(", PAGE, "not_found"),
    ("distrowatch", None, None, "not_found"),
]


@pytest.fixture(scope="module")
def answered(spark):
    indexed_cases = list(enumerate(CASES))
    snapshot_rows = [
        (n, n, timestamp_at(0.9), 200, body, None)
        for n, (_, _, body, _) in indexed_cases
    ]
    target_rows = [
        (n, source, "acme", "8", query) for n, (source, query, _, _) in indexed_cases
    ]
    return table(spark, schemas.SNAPSHOTS, snapshot_rows), table(
        spark, schemas.TARGETS, target_rows
    )


def test_every_response_yields_counters_or_rejection_reason(answered):
    outcomes = collect_rows(
        collectors.extract_outcomes(*answered),
        "snapshot_id",
        "reason",
        "counters",
        "ts",
    )
    assert [reason or dict(counters) for _, reason, counters, _ in outcomes] == [
        c[-1] for c in CASES
    ]
    assert {ts for *_, ts in outcomes} == {MONDAY}


def test_validates_target_and_fetch_status_before_body(spark):
    body = '{"pull_count":1,"star_count":1}'
    fetches = [
        (1, 299, None),
        (1, 300, None),
        (1, None, None),
        (1, 200, "reset"),
        (2, 500, None),
    ]
    snapshot_rows = [
        (n, target_id, MONDAY, status, body, error)
        for n, (target_id, status, error) in enumerate([*fetches, (3, 200, None)])
    ]
    target_rows = [(1, "dockerhub", "a", "b", None), (2, "dockerhub", "a", None, None)]
    outcomes = collectors.extract_outcomes(
        table(spark, schemas.SNAPSHOTS, snapshot_rows),
        table(spark, schemas.TARGETS, target_rows),
    )
    reasons = [reason for _, reason in collect_rows(outcomes, "snapshot_id", "reason")]
    assert reasons == [None, *["fetch_failed"] * 3, *["bad_target"] * 2]


def test_snapshot_at_exactly_max_age_is_fresh(spark):
    snapshot_rows = [
        (1, 1, timestamp_at(days=-1), 200, "x", None),
        (2, 2, timestamp_at(-0.001, days=-1), 200, "x", None),
        (3, 3, timestamp_at(-5), 200, "x", None),
        (4, 3, timestamp_at(-5), 200, "", None),
        (5, 4, timestamp_at(1), 200, "x", None),
        (6, 4, timestamp_at(-1), 503, "x", None),
    ]
    targets_df = table(
        spark, schemas.TARGETS, [(n, "github", "a", "b", None) for n in (1, 2, 3, 4)]
    )
    stale_df = targets.stale_targets(
        targets_df, table(spark, schemas.SNAPSHOTS, snapshot_rows), MONDAY
    )
    assert collect_rows(stale_df, "target_id", "reason") == [
        (2, "outdated"),
        (3, "empty"),
        (4, "missing"),
    ]


def test_published_payloads_contain_exactly_counters_and_timestamp(
    spark, data_dir, stated
):
    expected = {
        (target_id, snapshot_id, topic): {}
        for snapshot_id, target_id, _, topic in collect_rows(stated("assign_topics"))
    }
    counters_by_snapshot = {
        snapshot_id: counters for (_, snapshot_id, _), counters in expected.items()
    }
    timestamps = dict(collect_rows(stated("good_answers"), "snapshot_id", "ts"))
    for snapshot_id, _, _, field, value in collect_rows(
        stated("stream_publish_snapshots")
    ):
        counters_by_snapshot[snapshot_id][field] = value
    for target_id, _, _, hits, topic, timestamps[None] in collect_rows(
        stated("weekly_usage")
    ):
        expected[target_id, None, topic] = {"hits": hits}

    published = collect_rows(collection.publish_messages(spark, data_dir))
    assert Counter(message[:3] for message in published) == Counter(expected.keys())
    for target_id, snapshot_id, topic, ts, n_counters, payload in published:
        counters = expected[target_id, snapshot_id, topic]
        assert (ts, n_counters) == (timestamps[snapshot_id], len(counters))
        assert json.loads(payload, parse_float=str) == {
            **counters,
            "ts": f"{ts.isoformat()}Z",
        }
    expected_payloads = [
        (message[1], message[-1]) for message in published if message[1] is not None
    ]
    assert_same_rows(
        collect_rows(collection.encode_payloads(spark, data_dir)), expected_payloads
    )
