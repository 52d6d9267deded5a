"""Edge-case tests for time series reads and aggregations."""

import random
import statistics
from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    MONDAY,
    assert_same_rows,
    timestamp_at,
    make_point_log,
    make_point,
    collect_rows,
)
from uptake.functions.periods import DAY, HOUR, WEEK
from uptake.operators import aggregates, growth, rates, runs, series


def make_time_series(spark, *readings):
    return make_point_log(
        spark, [make_point(timestamp_at(second), value) for second, value in readings]
    )


def test_last_write_wins_per_field(spark):
    log = make_point_log(
        spark,
        [make_point(MONDAY, 9), make_point(MONDAY, 2, "stars"), make_point(MONDAY, 1)],
    )
    counts_df = series.count_rewrites(log.union(log))
    assert collect_rows(counts_df, "field", "value", "n_rows", "n_values") == [
        ("pulls", 1, 4, 2),
        ("stars", 2, 2, 1),
    ]


def test_daily_close_uses_last_write_at_latest_timestamp(spark):
    log = make_time_series(spark, (50, 1), (50, 2), (10, 3))
    extreme_seq_df = log.withColumn("seq", (log.seq - 2) * (2**63 - 1))
    assert collect_rows(series.daily_closes(extreme_seq_df), "close") == [(2,)]


def test_time_range_includes_start_and_excludes_stop(spark):
    log = make_point_log(
        spark,
        [
            make_point(timestamp_at(n), n, org=org)
            for n in range(4)
            for org in ("a", "b", None)
        ],
    )
    for tags, count in [
        ({}, 3),
        ({"org": "a"}, 1),
        ({"org": ["a", "b"]}, 2),
        ({"org": None}, 1),
    ]:
        result = series.read_series(
            log, "usage", "pulls", timestamp_at(1), timestamp_at(3), tags
        )
        assert collect_rows(result, "value") == [(1,)] * count + [(2,)] * count


def test_downsample_rejects_intervals_under_one_minute(spark):
    with pytest.raises(ValueError, match="one minute"):
        series.downsample(make_time_series(spark), timedelta(seconds=59))


def test_collection_gaps_must_strictly_exceed_threshold(spark):
    log = make_time_series(spark, (0, 1), (3600, 1), (7201, 1), (20_000, 1))
    gaps = series.collection_gaps(log, timestamp_at(20_000), HOUR)
    assert collect_rows(gaps, "gap_start", "gap_end", "gap_seconds") == [
        (timestamp_at(3600), timestamp_at(7201), 3601),
        (timestamp_at(7201), None, 12_799),
    ]


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(4)

    def generate_events(count):
        return [
            (rng.choice("aab") if n % 9 else None, 6 * rng.randint(0, 200))
            for n in range(count)
        ]

    left_events = generate_events(300)
    right_events = generate_events(60)
    left_df, right_df = (
        make_point_log(
            spark,
            [
                make_point(timestamp_at(hours=hour), n, org=org)
                for n, (org, hour) in enumerate(events)
            ],
        )
        for events in (left_events, right_events)
    )

    def find_expected_value(org, hour):
        candidates = [
            (h, n)
            for n, (o, h) in enumerate(right_events)
            if org and o == org and 0 <= hour - h <= 48
        ]
        return float(max(candidates)[1]) if candidates else None

    joined_df = series.join_as_of(left_df, right_df, ["org"], 48 * HOUR)
    assert [value for _, value in collect_rows(joined_df, "seq", "known_value")] == [
        find_expected_value(*event) for event in left_events
    ]


@pytest.mark.parametrize(
    "base", [0, 4.3e9, 2**32 - 2, 2**32 + 2**15 - 2, -(2**40) - 2, 1e15]
)
def test_variance_is_numerically_stable_for_large_counters(spark, base):
    values = [base + offset for offset in (0, 1, 1, 3, 4, 4, 7)]
    stats = aggregates.basic_stats(
        make_time_series(spark, *enumerate(values)).repartition(3), DAY
    )
    assert_same_rows(
        collect_rows(stats, "variance"),
        [(statistics.variance(values),)],
        tolerance=1e-11,
    )


def test_variance_and_stdev_are_null_for_one_point_and_zero_for_constant_values(spark):
    stats = aggregates.basic_stats(
        make_time_series(spark, (-1, 5), (0, 0.1), (1, 0.1), (2, 0.1)), DAY
    )
    assert collect_rows(stats, "n_points", "variance", "stdev") == [
        (1, None, None),
        (3, 0, 0),
    ]


def test_quantiles_match_numpy(spark):
    rng = random.Random(5)
    groups = {str(n): [rng.randint(-5, 5) for _ in range(n)] for n in range(1, 12)}
    log = make_point_log(
        spark,
        [
            make_point(timestamp_at(n), v, org=org)
            for org, values in groups.items()
            for n, v in enumerate(values)
        ],
    )
    percentiles = (0, 25, 50, 75, 100)
    methods = ("linear", "median_unbiased")
    expected = [
        (
            org,
            pct,
            *(float(np.percentile(values, pct, method=method)) for method in methods),
        )
        for org, values in groups.items()
        for pct in percentiles
    ]
    result = aggregates.quantiles(log, WEEK, percentiles)
    assert_same_rows(collect_rows(result, "org", "pct", "r7", "r8"), expected)


def test_histogram_upper_bounds_are_inclusive(spark):
    log = make_time_series(spark, (-1, -3), (0, 1), (1, 1.5), (2, 2.5), (3, 9))
    buckets = aggregates.histogram(log, WEEK, [1, 2.5]).where(
        "period_start >= '2024-01-01'"
    )
    assert collect_rows(buckets, "le", "n_bucket", "n_cumulative", "n_running") == [
        ("+Inf", 1, 4, 5),
        ("1", 1, 1, 2),
        ("2.5", 2, 3, 4),
    ]


def test_top_k_ranks_series_groups_with_nulls_first(spark):
    scores = [("a", "x", 3), ("a", "y", 3), (None, "x", 6), ("b", "x", 5)]
    log = make_point_log(
        spark,
        [
            make_point(MONDAY, value, org=org, image=image)
            for org, image, value in scores
        ],
    )
    top_df = aggregates.top_k(log, DAY, k=2, aggregation="sum", group_by=["org"])
    assert collect_rows(top_df, "rank", "org", "value") == [
        (1, None, 6),
        (2, "a", 3),
        (2, "a", 3),
    ]


def test_derivative_carries_single_sample_forward_at_most_ten_periods(spark):
    readings = [(0, 0), (10.5, 21), (21, 0), (22, 5), (22.5, 3), (23, 100)]
    log = make_point_log(
        spark,
        [
            make_point(timestamp_at(hours=hour), value * 3600)
            for hour, value in readings
        ],
    )
    assert collect_rows(rates.derivative(log, HOUR), "from_ts", "to_ts", "rate") == [
        (timestamp_at(0), timestamp_at(hours=10.5), 2),
        (timestamp_at(hours=21), timestamp_at(hours=22.5), 2),
    ]


def test_gap_equal_to_timeout_continues_run(spark):
    log = make_time_series(spark, (-1, 1), (299, 2), (599, 3), (900, 4))
    assert collect_rows(
        runs.final_values(log), "run_start", "ts", "value", "n_points"
    ) == [
        (timestamp_at(-1), timestamp_at(599), 3, 3),
        (timestamp_at(900), timestamp_at(900), 4, 1),
    ]


@pytest.mark.parametrize("timeout", [1, 300, 3600])
def test_dense_run_counts_each_timestamp_once(spark, timeout):
    log = make_time_series(
        spark, *((second, value) for value in (1, 2) for second in range(-400, 400))
    )
    result = runs.final_values(log, timedelta(seconds=timeout))
    assert collect_rows(result, "run_start", "ts", "value", "n_points") == [
        (timestamp_at(-400), timestamp_at(399), 2, 800)
    ]


def test_daily_increase_handles_counter_resets_and_failed_readings(spark):
    readings = [(0, 100), (24, 110), (25, 0), (26, 55), (27, 20), (100, 9)]
    log = make_point_log(
        spark, [make_point(timestamp_at(hours=hour), value) for hour, value in readings]
    )
    rows = collect_rows(
        growth.daily_increase(log), "day", "increase", "n_steps", "n_resets"
    )
    assert [row[1:] for row in rows] == [(10 - 55 + 20, 3, 1), (9, 1, 1)]
