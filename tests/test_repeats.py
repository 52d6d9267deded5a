"""Tests that chunked repeat suppression matches a sequential scan of each full series."""

import random
from datetime import timedelta

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_point_log,
    make_point,
    collect_rows,
)
from uptake.operators import repeats
from uptake.queries import aggregates, streams
from uptake.schemas import SERIES

COLUMNS = (*SERIES, "field", "value", "ts")


def reference_suppress_repeats(points, interval=timedelta(minutes=10)):
    """Yield points in input order, dropping repeats of a key's last emitted value within `interval`."""
    last_emitted = {}
    for row in points:
        key, value, ts = row[:7], row[7], row[8]
        if (
            key not in last_emitted
            or value != last_emitted[key][0]
            or ts >= last_emitted[key][1] + interval
        ):
            last_emitted[key] = value, ts
            yield row


def generate_random_series(step_seconds, seed):
    """Yield points for series that never, rarely or often change, with gaps sampled from `step_seconds`."""
    rng = random.Random(seed)
    for series_id, change_probability in enumerate([0, 0, 0.002, 0.02, 0.5]):
        elapsed_seconds = value = 0
        for _ in range(1500):
            elapsed_seconds += rng.choice(step_seconds)
            value = (value + (rng.random() < change_probability)) % 2
            yield make_point(
                timestamp_at(elapsed_seconds),
                value,
                org=str(series_id) if series_id else None,
            )


@pytest.mark.parametrize("hours", [1, 30, 500])
def test_suppresses_repeats_in_event_time_order(spark, hours):
    interval = timedelta(hours=hours)
    points = list(generate_random_series([1, 1800, 3600, 20_000], hours))
    deduplicated_df = repeats.suppress_repeats(
        make_point_log(spark, points[::-1]), interval
    )
    assert_same_rows(
        collect_rows(deduplicated_df, *COLUMNS),
        reference_suppress_repeats(points, interval),
    )


@pytest.mark.parametrize("rows_per_chunk", [20, 400, 10_000])
def test_suppresses_repeats_by_arrival_with_out_of_order_points(spark, rows_per_chunk):
    points = list(
        generate_random_series(
            [-3000, -300, 0, 100, 300, 300, 600, 3000], rows_per_chunk
        )
    )
    log_df = make_point_log(spark, points)
    deduplicated_df = repeats.suppress_repeats_by_arrival(
        log_df.where("seq > 1"), log_df.where("seq = 1"), rows_per_chunk=rows_per_chunk
    )
    assert_same_rows(
        collect_rows(deduplicated_df, *COLUMNS),
        list(reference_suppress_repeats(points))[1:],
    )


def test_batch_matches_reference_on_sample_store(spark, data_dir, stated):
    points = sorted(
        collect_rows(stated("current_points"), *COLUMNS), key=lambda row: row[-1]
    )
    assert_same_rows(
        collect_rows(aggregates.suppress_repeats(spark, data_dir)),
        reference_suppress_repeats(points),
    )


def test_stream_matches_reference_on_sample_feed(spark, data_dir, stated):
    points = sorted(collect_rows(stated("ingest_metrics")), key=lambda row: row[-1])
    assert_same_rows(
        collect_rows(streams.stream_suppress_repeats(spark, data_dir)),
        reference_suppress_repeats(points),
    )
