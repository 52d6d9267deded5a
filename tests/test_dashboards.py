"""Tests for dashboard panels."""

from collections import defaultdict
from dataclasses import replace
from statistics import mean

import pytest

from tests.support import MONDAY, assert_same_rows, make_point_log, collect_rows
from uptake.plans import dashboards
from uptake.queries import store
from uptake.queries.settings import RUN_TIME

REDUCERS = {
    "last": lambda values: values[-1],
    "mean": mean,
    "sum": sum,
    "min": min,
    "max": max,
}


def draw(panel, points, now):
    """Compute a panel's expected rows from current points, which must be sorted by timestamp."""
    filters = {"measurement": panel.measurement, "field": panel.field, **panel.tags}
    values_by_step = defaultdict(lambda: defaultdict(list))
    for row in points:
        matches_filters = all(
            row[k] in (v if isinstance(v, list) else [v]) for k, v in filters.items()
        )
        if matches_filters and now - panel.range <= row["ts"] < now:
            legend = panel.legend.format(
                **{k: v or "" for k, v in row["series"].items()}
            )
            step_start = row["ts"] - (row["ts"] - MONDAY) % panel.step
            values_by_step[legend, step_start][str(row["series"])].append(row["value"])
    aggregates = {
        key: REDUCERS[panel.across_series](
            map(REDUCERS[panel.within_step], series.values())
        )
        for key, series in values_by_step.items()
    }
    legends_by_peak = dict.fromkeys(
        legend for legend, _ in sorted(aggregates, key=lambda k: (-aggregates[k], k))
    )
    top_legends = list(legends_by_peak)[: panel.top]
    return [
        (panel.dashboard, panel.title, *key, value)
        for key, value in aggregates.items()
        if key[0] in top_legends
    ]


def test_single_pass_refresh_matches_per_panel_results(spark, data_dir, stated):
    points = sorted(stated("current_points").to_pylist(), key=lambda row: row["ts"])
    expected_by_panel = [
        draw(panel, points, RUN_TIME.replace(tzinfo=None))
        for panel in dashboards.load_panels()
    ]
    assert all(expected_by_panel)
    assert_same_rows(
        collect_rows(store.dashboard_refresh(spark, data_dir)),
        sum(expected_by_panel, []),
    )


def test_rejects_invalid_panels(spark, tmp_path):
    panel = dashboards.load_panels()[0]
    with pytest.raises(ValueError, match="median"):
        replace(panel, within_step="median")
    with pytest.raises(ValueError, match="titles"):
        dashboards.refresh_dashboards(
            make_point_log(spark, []), [panel, panel], MONDAY, tmp_path
        )
