"""Tests for each report, using inputs small enough to verify by hand."""

import random

import numpy as np
import pytest

from tests.support import (
    MONDAY,
    timestamp_at,
    make_feed,
    make_point_log,
    make_payload,
    make_point,
    collect_rows,
    table,
)
from uptake import schemas
from uptake.functions.periods import DAY, HOUR
from uptake.operators import (
    aggregates,
    coverage,
    feed_audit,
    growth,
    projects,
    rankings,
    usage,
)
from uptake.operators.aggregates import Buckets


def test_weekly_growth_requires_consecutive_weeks(spark):
    log_df = make_point_log(
        spark,
        [
            make_point(timestamp_at(days=d), v)
            for d, v in [(0, 1), (6, 100), (7, 150), (21, 400)]
        ],
    )
    actual = collect_rows(
        growth.weekly_growth(log_df), "week_start", "gain", "growth", "mean_gain"
    )
    assert [row[1:] for row in actual] == [
        (None, None, None),
        (50, 0.5, 50),
        (None, None, 50),
    ]


def test_spike_score_uses_median_absolute_deviation(spark):
    closes = np.cumsum([0, 9, 10, 11, 12, 50])
    log_df = make_point_log(
        spark,
        [make_point(timestamp_at(days=day), close) for day, close in enumerate(closes)],
    )
    actual = collect_rows(
        growth.growth_spikes(log_df, min_days=5), "gain", "median_gain", "mad", "score"
    )
    assert actual == [(50, 11, 1, 39)]


def test_gain_correlation_matches_orgs_case_insensitively(spark):
    closes = {("pulls", "Acme"): [0, 1, 3, 6], ("stars", "acme"): [0, 1, 4, 6]}
    points = [
        make_point(timestamp_at(days=day), close, field, org=org, platform="p")
        for (field, org), values in closes.items()
        for day, close in enumerate(values)
    ]
    metric_filters = (
        projects.platform_field_filter("p", field) for field in ("pulls", "stars")
    )
    actual = collect_rows(
        growth.gain_correlation(
            make_point_log(spark, points), *metric_filters, min_days=3
        )
    )
    assert actual == [("acme", 3, pytest.approx(0.5))]


def test_scorecard_sums_latest_values_across_org_aliases(spark):
    points = [
        make_point(timestamp_at(0), 5, platform="dockerhub", org="Acme"),
        make_point(timestamp_at(1), 7, platform="dockerhub", org="Acme"),
        make_point(timestamp_at(0), 30, platform="dockerhub", org="acme-inc"),
        make_point(
            timestamp_at(0), 900, platform="dockerhub", org="acme", host="other"
        ),
        make_point(timestamp_at(0), 4, "hits", platform="epel", org="acme", image="9"),
        make_point(
            timestamp_at(0), 6, "hits", platform="epel", org="acme", image="all"
        ),
    ]
    org_map_df = table(spark, schemas.ORG_MAP, [("acme-inc", "acme")])
    scorecard_df = projects.scorecard(make_point_log(spark, points), org_map_df, "h")
    assert collect_rows(scorecard_df) == [("acme", 4, 37, None, None, None, 6, None)]


def test_engagement_uses_last_complete_poll_per_day(spark):
    fields = "total_users", "active_users", "monthly_active_users", "banned_users"
    polls = {0: (1, 1, 1, 1), 1: (100, 10, 40, 2), 2: (999, 999), 24: (300, 40, 60, 6)}
    points = [
        make_point(
            timestamp_at(hours=hour),
            value,
            field,
            measurement="social",
            platform="chat",
        )
        for hour, values in polls.items()
        for field, value in zip(fields, values)
    ]
    report_df = projects.chat_engagement(make_point_log(spark, points))
    actual = collect_rows(
        report_df, "n_days", "stickiness", "active_share", "banned_share"
    )
    assert actual == [(2, 0.5, 0.25, 0.02)]


def make_weekly_hits(spark, rows):
    """Build a weekly hits DataFrame from (name, week, hits, architecture) tuples."""
    countme_rows = [
        (name, "epel-9", week, hits, None, None, arch, 1)
        for name, week, hits, arch in rows
    ]
    return table(spark, schemas.COUNTME, countme_rows)


def test_systems_with_equal_hits_have_same_rank(spark):
    rows = [
        ("A", 1, 1),
        ("b", 1, 3),
        (" a", 2, 1),
        ("A", 2, 3),
        ("b", 2, 2),
        ("c", 2, 2),
    ]
    assert collect_rows(
        usage.market_share(make_weekly_hits(spark, [(*row, None) for row in rows]))
    ) == [
        (1, "a", 1, 0.25, 2, None),
        (1, "b", 3, 0.75, 1, None),
        (2, "a", 4, 0.5, 1, 1),
        (2, "b", 2, 0.25, 2, -1),
        (2, "c", 2, 0.25, 2, None),
    ]


def test_usage_breakdown_distinguishes_subtotals_from_null_dimensions(spark):
    hits_df = make_weekly_hits(
        spark, [("a", 2, 1, "arm"), ("a", 2, 2, None), ("a", 1, 8, "arm")]
    )
    targets_df = table(spark, schemas.TARGETS, [(1, "epel", "a", None, None)])
    breakdown_df = usage.usage_breakdown(hits_df, targets_df).where(
        "grain IN ('-a-', '---')"
    )
    expected = [("---", None, 3), ("-a-", None, 2), ("-a-", "arm", 1)]
    assert collect_rows(breakdown_df, "grain", "arch", "hits") == expected


def test_ranking_movers_uses_first_entry_of_latest_daily_snapshot(spark):
    schema = "snapshot_id long, fetched_at timestamp, pos int, name string, rank long, hits long"
    rank_rows = [
        (1, 0, 1, 50),
        (2, 1, 1, 9),
        (2, 1, 2, 30),
        (3, 24, 1, 4),
        (4, 72, 1, 1),
    ]
    entries = [
        (n, timestamp_at(hours=hour), pos, "a", rank, 100 - rank)
        for n, hour, pos, rank in rank_rows
    ]
    actual = collect_rows(rankings.ranking_movers(table(spark, schema, entries)))
    assert [row[2:] for row in actual] == [
        (9, 91, None, None),
        (4, 96, 5, 5),
        (1, 99, None, None),
    ]


def test_last_write_wins_when_untagged_topics_collide(spark):
    records = [("a:1", {"x": 1, "y": 1}), ("b:2", {"x": 2}), ("tagged", {"x": 3})]
    feed_df = make_feed(
        spark,
        [
            (f"stats/social/{name}", make_payload(MONDAY, **fields))
            for name, fields in records
        ],
    )
    actual = collect_rows(feed_audit.series_collisions(feed_df))
    assert [row[2:] for row in actual] == [(2, 1, 1), (1, 1, 0)]


def test_coverage_reports_live_silent_missing_and_unclaimed_statuses(spark):
    targets = [
        (1, "epel", "a", None),
        (2, "dockerhub", "a", None),
        (3, "mattermost", None, "chat"),
    ]
    points = [
        make_point(timestamp_at(0), 1, platform="epel", org="a", image="8"),
        make_point(timestamp_at(-1), 1, platform="epel", org="a", image="9"),
        make_point(timestamp_at(0), 1, platform="dockerhub", org="a"),
        *(
            make_point(
                timestamp_at(0), 1, measurement="social", platform="chat", host=host
            )
            for host in "xy"
        ),
    ]
    targets_df = table(spark, schemas.TARGETS, [(*target, None) for target in targets])
    coverage_df = coverage.target_coverage(
        targets_df, make_point_log(spark, points), timestamp_at(hours=1), HOUR
    )
    assert collect_rows(coverage_df, "target_id", "status", "n_polls") == [
        (None, "unclaimed", 1),
        (1, "live", 1),
        (1, "silent", 1),
        (2, "missing", 0),
        (3, "live", 1),
    ]


def test_top_groups_keep_all_fields_and_histograms_use_per_field_buckets(spark):
    values = [
        ("pulls", "a", 9),
        ("stars", "a", 3),
        ("pulls", "b", 1),
        ("stars", "b", 99),
    ]
    log_df = make_point_log(
        spark, [make_point(MONDAY, n, field, org=org) for field, org, n in values]
    )
    top_groups_df = aggregates.filter_top_groups(log_df, DAY, ["pulls"], 1, ["o*"])
    buckets = [Buckets("usage", [5]), Buckets("usage", [4], ["stars"])]
    histograms_df = aggregates.histograms(top_groups_df, DAY, buckets)
    assert collect_rows(histograms_df, "field", "le", "n_running") == [
        ("pulls", "+Inf", 1),
        ("pulls", "5", 0),
        ("stars", "+Inf", 1),
        ("stars", "4", 1),
    ]


def test_yearly_quantiles_match_numpy(spark):
    values = random.Random(3).choices(range(200), k=330)
    log_df = make_point_log(
        spark,
        [make_point(timestamp_at(days=day), value) for day, value in enumerate(values)],
    )
    _, r7, r8 = zip(
        *collect_rows(
            aggregates.quantiles(log_df, 365 * DAY, [0, 33, 99]), "pct", "r7", "r8"
        )
    )
    assert r7 == pytest.approx(np.percentile(values, [0, 33, 99]))
    assert r8 == pytest.approx(
        np.percentile(values, [0, 33, 99], method="median_unbiased")
    )
