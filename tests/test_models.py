"""Tests that validate models against brute-force search and on holdout data."""

from collections import defaultdict
from datetime import date, datetime
from functools import cache
from itertools import combinations
from statistics import mean, median

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, when

from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_point_log,
    make_point,
    collect_rows,
    table,
)
from uptake.models import curves, trends
from uptake.plans import training
from uptake.queries import insights
from uptake.schemas import SERIES
from uptake.sources.inputs import Inputs
from uptake.sources.tables import Table

HOLDOUT_DATE = date(2024, 1, 8)


@pytest.fixture(scope="module")
def histories(stated):
    """Return daily closes and gains, keyed by series and field, then by day."""
    rows_by_key = defaultdict(dict)
    for row in sorted(stated("daily_closes").to_pylist(), key=lambda row: row["day"]):
        rows_by_key[*row["series"].values(), row["field"]][row["day"]] = row
    return rows_by_key


def brute_force_min_error(x, y):
    """Return the minimum L1 error by trying all point pairs, as an optimal line passes through a pair."""
    i, j = np.array(list(combinations(range(len(x)), 2))).T
    slopes = (y[j] - y[i]) / (x[j] - x[i])
    return np.abs(y - y[i, None] - slopes[:, None] * (x - x[i, None])).sum(axis=1).min()


def phase_cost(gains):
    return 2 + len(gains) * np.log(gains).var()


@cache
def brute_force_min_cost(gains: tuple) -> float:
    split_points = range(7, len(gains) - 6)
    return min(
        [
            phase_cost(gains),
            *(
                phase_cost(gains[:n]) + brute_force_min_cost(gains[n:])
                for n in split_points
            ),
        ]
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(-400, 20),
        st.integers(0, 5) | st.integers(4 * 10**9, 5 * 10**9),
        min_size=2,
    )
)
def test_lad_fit_minimizes_absolute_error(closes):
    x, y = np.array(sorted(closes.items()), dtype=float).T
    [(_, _, error)] = trends.fit_lad_lines(x[None], y[None])
    assert error <= brute_force_min_error(x, y) * (1 + 1e-9) + 0.001 * len(x)


def test_trends_match_brute_force_on_sample_store(spark, data_dir, histories):
    actual = {
        row[:7]: row[7:]
        for row in collect_rows(insights.robust_growth_trend(spark, data_dir))
    }
    cumulative_fields = ("pulls", "stars", "total_users")
    assert set(actual) == {
        k
        for k, history in histories.items()
        if k[6] in cumulative_fields and len(history) >= 14
    }
    for key, (n_days, slope, intercept, error) in actual.items():
        x = np.array([(day - date(2024, 1, 1)).days for day in histories[key]])
        y = np.array([row["close"] for row in histories[key].values()])
        assert n_days == len(x)
        assert error == pytest.approx(np.abs(y - intercept - slope * x).sum(), abs=1e-3)
        assert error == pytest.approx(brute_force_min_error(x, y), abs=1e-3)


def test_change_points_match_brute_force_on_sample_store(spark, data_dir, histories):
    phases = defaultdict(list)
    for row in collect_rows(insights.adoption_change_points(spark, data_dir)):
        phases[*row[:6], "pulls"].append(row[6:])
    assert max(map(len, phases.values())) > 1
    for key, history in histories.items():
        gains = {
            day: row["gain"] for day, row in history.items() if (row["gain"] or 0) > 0
        }
        assert (key in phases) == (key[6] == "pulls" and len(gains) >= 14)
        if key in phases:
            segments = [
                [g for day, g in gains.items() if start <= day <= end]
                for start, end, _, _ in phases[key]
            ]
            assert (
                sum(segments, []) == list(gains.values())
                and min(map(len, segments)) >= 7
            )
            assert sum(map(phase_cost, segments)) == pytest.approx(
                brute_force_min_cost(tuple(gains.values()))
            )
            expected_stats = [
                (len(segment), float(np.exp(np.log(segment).mean())))
                for segment in segments
            ]
            assert_same_rows([phase[2:] for phase in phases[key]], expected_stats)


def test_forecast_beats_last_close_baseline_on_holdout_week(spark, data_dir, histories):
    forecast_rows = collect_rows(insights.forecast_pulls(spark, data_dir))
    expected = []
    for (*series, field), history in histories.items():
        train_closes = [
            row["close"] for day, row in history.items() if day < HOLDOUT_DATE
        ]
        if field == "pulls" and len(train_closes) >= 14:
            holdout_days = (date(2024, 1, n) for n in range(8, 15))
            expected += [
                (*series, day, train_closes[-1], history.get(day, {}).get("close"))
                for day in holdout_days
            ]
    assert_same_rows([row[:-1] for row in forecast_rows], expected)
    assert all(0 <= row[-1] < np.inf for row in forecast_rows)
    scored_rows = [row[-3:] for row in forecast_rows if row[-2] not in (None, row[-3])]
    assert (
        median(
            abs(forecast - actual) / abs(baseline - actual)
            for baseline, actual, forecast in scored_rows
        )
        <= 0.35
    )


def test_forecast_skips_failed_readings_and_avoids_data_leakage(spark, tmp_path):
    linear_points = [
        make_point(timestamp_at(days=n), 0 if n in (5, 19) else 100 + 10 * n, org="a")
        for n in range(20)
    ]
    zero_points = [make_point(timestamp_at(days=n), 0, org="b") for n in range(20)]
    log_df = make_point_log(
        spark,
        [*linear_points, *zero_points, make_point(timestamp_at(days=20), 1e6, org="a")],
    )
    scored_df = training.backtest_forecast(log_df, date(2024, 1, 21), tmp_path, days=1)
    assert_same_rows(
        collect_rows(scored_df, "org", "baseline", "actual", "forecast"),
        [("a", 0.0, 1e6, 300.0), ("b", 0.0, None, 0.0)],
    )
    assert collect_rows(Table(spark, tmp_path / "error").read(), "n_scored") == [(1,)]


def assert_valid_clusters(vectors, labels, distances, k):
    assert set(labels) == set(range(k))
    centroids = np.array(
        [vectors[np.array(labels) == n].mean(axis=0) for n in range(k)]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(vectors)), labels], abs=1e-9
    )
    assert (distances <= centroid_distances.min(axis=1) + 0.01).all()


def test_adoption_curve_clusters_are_valid_on_sample_data(spark, data_dir, stated):
    weekly_rows = collect_rows(stated("system_hits"))
    hits_by_system = defaultdict(lambda: np.zeros(26))
    for week, system, count in weekly_rows:
        if (weeks_ago := weekly_rows[-1][0] - week) < 26:
            hits_by_system[system][25 - weeks_ago] = count
    actual = collect_rows(insights.cluster_adoption_curves(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (s, h.max()) for s, h in hits_by_system.items() if h.max() > 0
    )
    systems, _, labels, distances = zip(*actual, strict=True)
    vectors = np.array(
        [hits_by_system[system] / hits_by_system[system].max() for system in systems]
    )
    assert_valid_clusters(vectors, labels, distances, 4)
    assert (
        np.square(distances).sum()
        <= 0.6 * np.square(vectors - vectors.mean(axis=0)).sum()
    )


@pytest.mark.parametrize("n_distinct", [1, 3, 4, 12])
def test_curves_in_one_grid_cell_yield_nonempty_clusters_regardless_of_partitioning(
    spark, n_distinct
):
    vectors = np.array([[1.0, 1 - n**2 / 1000] for n in range(n_distinct)] * 2)
    curves_df = table(spark, "n int, curve array<double>", enumerate(vectors.tolist()))
    first, second = (
        collect_rows(
            curves.cluster_curves(curves_df.repartition(n_partitions))[0],
            "n",
            "cluster",
            "distance",
        )
        for n_partitions in (1, 5)
    )
    assert first == second
    _, labels, distances = zip(*first, strict=True)
    assert_valid_clusters(vectors, labels, distances, min(n_distinct, 4))


def test_active_user_estimates_beat_median_baseline_on_holdout_week(
    spark, data_dir, stated
):
    estimate_rows = collect_rows(insights.estimate_active_users(spark, data_dir))
    polls = collect_rows(
        stated("pivot_fields"), *SERIES, "ts", "total_users", "active_users"
    )
    assert [row[:9] for row in estimate_rows] == [
        p for p in polls if p[2] == "reddit" and (p[7] or 0) > 0
    ]
    train_by_series, test_rows = defaultdict(list), []
    for *series, ts, _, active, split, estimate in estimate_rows:
        assert 0 <= estimate < np.inf
        assert split == (
            "missing"
            if active is None
            else "train" if ts.date() < HOLDOUT_DATE else "test"
        )
        if split == "train":
            train_by_series[tuple(series)].append(active)
        elif split == "test":
            test_rows.append((tuple(series), active, estimate))
    train_values = sum(train_by_series.values(), [])
    model_error = mean(
        abs(np.log1p(prediction) - np.log1p(active))
        for _, active, prediction in test_rows
    )
    baseline_error = mean(
        abs(np.log1p(median(train_by_series[s] or train_values)) - np.log1p(a))
        for s, a, _ in test_rows
    )
    assert model_error <= 0.8 * baseline_error


def test_estimates_are_independent_of_test_labels_and_partitioning(
    spark, tiny_data_dir, tmp_path
):
    log_df = Inputs(spark, tiny_data_dir).points.where("platform = 'reddit'")
    is_test_label = expr("field = 'active_users' AND ts >= '2024-01-08'")
    perturbed_df = log_df.withColumn(
        "value", when(is_test_label, 1e6).otherwise(log_df.value)
    ).repartition(5)
    first_df, second_df = (
        training.estimate_active_users(df, datetime(2024, 1, 8), tmp_path / str(i))
        for i, df in enumerate([log_df, perturbed_df])
    )
    assert (
        collect_rows(first_df.drop("active_users"))
        == collect_rows(second_df.drop("active_users"))
        != []
    )
