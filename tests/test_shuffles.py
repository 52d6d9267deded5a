"""Tests that full-store jobs shuffle points once, into partitions of bounded size."""

import re
from datetime import UTC, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import (
    MONDAY,
    make_feed,
    make_point_log,
    make_payload,
    physical_plan,
    make_point,
    collect_rows,
)
from uptake.operators import distribution, rates, repeats, series
from uptake.plans import history, maintenance, retention
from uptake.queries.store import write_metric_files
from uptake.sources.point_store import drop_overridden

HOURS = [MONDAY + timedelta(hours=hour) for hour in range(48)]


def count_shuffles(plan):
    return len(re.findall(r"- Exchange (?:hash|range)partitioning", plan))


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the per-task row limit so that each day of test data spans multiple tasks."""
    monkeypatch.setattr(distribution, "ROWS_PER_TASK", 20, raising=False)


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of the latest write to each table, keyed by directory name."""
    plans_by_table = {}
    original_save = DataFrameWriter.save

    def capture_plan_and_save(writer, path=None, *args, **options):
        plans_by_table[str(path).partition("/_draft")[0].rpartition("/")[2]] = (
            physical_plan(writer._df)
        )
        original_save(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    return plans_by_table


@pytest.fixture
def log(spark):
    """Return two days of hourly points for two series, each written as 1 and overwritten with 2."""
    return make_point_log(
        spark,
        [make_point(ts, n, org=org) for n in (1, 2) for ts in HOURS for org in "ab"],
    )


def test_repartition_by_time_bounds_partition_size(log):
    sizes = collect_rows(
        series.repartition_by_time(log).groupBy(spark_partition_id()).count(), "count"
    )
    assert len(sizes) == 10 and max(sizes) <= (20,)


def test_merges_override_same_rows_with_and_without_join(spark, log, tmp_path):
    store = maintenance.load_points(log, tmp_path)
    store.merge(make_point_log(spark, [make_point(ts, 3, org="a") for ts in HOURS[:2]]))
    store.add_writes(
        make_point_log(spark, [make_point(ts, 4, org="a") for ts in HOURS[1::-1]])
    )
    store.merge(make_point_log(spark, [make_point(MONDAY, 5, org="a")]))
    result = drop_overridden(series.repartition_by_time(store.writes())).drop("day")
    assert collect_rows(result) == collect_rows(store.points())


def test_history_merge_uses_one_shuffle(spark, log, plans, tmp_path):
    nanos = int(MONDAY.replace(tzinfo=UTC).timestamp()) * 10**9
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.out").write_text(f"usage,host=a,org=a pulls=9 {nanos}\n" * 2)
    store_dir, input_dir, output_dir, quarantine_dir = (
        tmp_path / name for name in ("store", "in", "out", "q")
    )
    maintenance.load_points(log, store_dir)
    feed = make_feed(
        spark,
        [("stats/usage/dockerhub/o/i", make_payload(MONDAY, pulls=n)) for n in (7, 8)],
    )
    run_time = MONDAY.replace(year=2200)
    merged_df = history.merge_collectors(
        store_dir, feed, input_dir, run_time, output_dir, quarantine_dir
    ).read()
    assert collect_rows(
        merged_df.groupBy("value", "n_readings", "n_hosts", "conflict").count()
    ) == [
        (8, 1, 1, False, 1),
        (2, 1, 1, False, 95),
        (2, 3, 2, True, 1),
    ]
    file_name_shuffles = plans["out"].count("Exchange hashpartitioning(file_name")
    assert (
        count_shuffles(plans["out"]) - file_name_shuffles
        == count_shuffles(plans["store"])
        == 1
    )


def test_daily_rollup_build_and_refresh_use_one_shuffle_each(
    spark, log, plans, tmp_path, monkeypatch
):
    monkeypatch.setattr(maintenance, "BROADCAST_LIMIT_BYTES", 0, raising=False)
    maintenance.build_daily_rollup(log, tmp_path / "daily")
    assert count_shuffles(plans["daily"]) == 1
    updates_df = make_point_log(spark, [make_point(MONDAY, 7, org="a")]).withColumn(
        "seq", lit(999)
    )
    rollup = maintenance.refresh_daily_rollup(
        log.union(updates_df), updates_df, tmp_path / "daily"
    )
    assert count_shuffles(plans["daily"]) == 1
    assert collect_rows(rollup.read(), "org", "touched", "n_points", "sum_value") == [
        ("a", False, 24, 48),
        ("a", True, 24, 53),
        ("b", False, 24, 48),
        ("b", False, 24, 48),
    ]


def test_archive_export_uses_one_shuffle(spark, log, plans, tmp_path):
    log.write.parquet(str(tmp_path / "points.parquet"))
    summary_df = write_metric_files(spark, tmp_path)
    assert (
        collect_rows(summary_df, "n_lines", "n_values", "value_sum")
        == [(48, 48, 96)] * 2
    )
    assert count_shuffles(plans["archive"]) == 1


def test_repeat_suppression_uses_one_shuffle_for_any_number_of_sparse_fields(spark):
    timestamps = [MONDAY + timedelta(minutes=minute) for minute in range(30)]
    sparse_points = [
        make_point(ts, 1, org=str(org)) for ts in timestamps[::6] for org in range(20)
    ]
    last_emitted_df = make_point_log(
        spark, [make_point(MONDAY, 1, org="0"), make_point(MONDAY, 1)]
    )
    result = repeats.suppress_repeats_by_arrival(
        make_point_log(spark, sparse_points), last_emitted_df, rows_per_chunk=5
    )
    expected = sorted((str(org), ts) for ts in timestamps[::12] for org in range(20))[
        1:
    ]
    assert count_shuffles(physical_plan(result)) == 1
    assert collect_rows(result, "org", "ts") == expected
    mixed_df = make_point_log(
        spark, sparse_points + [make_point(ts, 1) for ts in timestamps]
    )
    result = repeats.suppress_repeats_by_arrival(
        mixed_df, last_emitted_df, rows_per_chunk=5
    )
    assert collect_rows(result, "org", "ts") == [
        (None, timestamps[10]),
        (None, timestamps[20]),
        *expected,
    ]


def test_retention_rollup_uses_one_shuffle(spark, log, plans, tmp_path):
    maintenance.load_points(log, tmp_path / "store")
    tiered_store = retention.TieredStore(
        spark, tmp_path / "store", tmp_path / "summaries"
    )
    tiered_store.roll_up(
        HOURS[24].date(), HOURS[24].date() + timedelta(days=1), tmp_path / "q"
    )
    rows = collect_rows(tiered_store.read(), "tier", "n_points", "sum_value")
    assert rows == [("day", 24, 48)] * 2 + [("hour", 1, 2)] * 48
    assert count_shuffles(plans["summaries"]) == 1


def test_log_compaction_uses_one_shuffle(log, plans, tmp_path):
    store = maintenance.write_compacted(log.union(log), tmp_path / "store")
    assert collect_rows(store.read(), "value", "n_rows", "n_values") == [(2, 4, 2)] * 96
    assert count_shuffles(plans["store"]) == 1


def test_merge_preview_runs_in_bounded_partitions(spark, log):
    incoming_df = make_point_log(
        spark, [make_point(MONDAY, n, org=org) for n, org in enumerate("abc", 1)]
    )
    preview_df = series.preview_merge(log, incoming_df)
    plan = physical_plan(preview_df)
    assert (
        count_shuffles(plan) == 1 and "Aggregate" not in plan.partition("Exchange")[2]
    )
    outcome_counts = dict(collect_rows(preview_df.groupBy("outcome").count()))
    assert outcome_counts == {"inserted": 1, "kept": 94, "unchanged": 1, "updated": 1}


def test_derivative_aggregates_only_in_bounded_partitions(log):
    result = rates.derivative(log, timedelta(hours=1))
    plan = physical_plan(result)
    assert count_shuffles(plan) == plan.count(", 10), REPARTITION_BY_NUM") == 2
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert collect_rows(result, "rate") == [(0,)] * 94
