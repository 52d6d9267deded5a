"""Tests for streaming jobs under late-arriving data, restarts and crashes."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql.functions import col, lit

from tests.support import MONDAY, timestamp_at, make_feed, make_payload, collect_rows
from uptake import schemas
from uptake.operators import messages
from uptake.sources.feed import Feed
from uptake.sources.keyed_tables import KeyedTable
from uptake.streaming import aggregates, ingest, sequences
from uptake.streaming.runner import Job, read_parquet_stream

PERIOD = timedelta(seconds=30)


class LiveFeed:
    """Test harness that writes to a feed directory and exposes it as streaming DataFrames."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "progress")
        self.messages = read_parquet_stream(
            spark, str(folder / "feed"), schemas.MESSAGES, max_files=1
        )
        self.points = messages.to_points(messages.decode(self.messages))
        self.first_seqs = count(100, 100)

    def deliver(self, *readings, server="a"):
        """Write one Parquet file with a message for each (second, value) pair."""
        first_seq = next(self.first_seqs)
        records = [
            (f"stats/social/{server}", make_payload(timestamp_at(second), n=n))
            for second, n in readings
        ]
        messages_df = make_feed(self.spark, records, first_seq).coalesce(1)
        messages_df.write.parquet(str(self.folder / "feed" / str(first_seq)))

    def drain(self, job, *columns):
        job.drain(self.checkpoint)
        return collect_rows(job.read(), *columns)

    def crash_after_storing(self, job):
        """Fail the next micro-batch after its writes finish but before the checkpoint commit."""

        def write_and_crash(batch_df, batch):
            job.store_batch(batch_df, batch)
            raise OSError("crash")

        with pytest.raises(Exception, match="crash"):
            Job(job.stream, write_and_crash, job.read).drain(self.checkpoint)


@pytest.fixture
def feed(spark, tmp_path):
    return LiveFeed(spark, tmp_path)


def test_restart_reads_only_uncommitted_data(feed):
    job = ingest.ingest(feed.messages, feed.output, f"{feed.output}-rejects")
    feed.deliver((0, 1), (1, 2))
    job.drain(feed.checkpoint)
    feed.deliver((-40_000_000, 3))
    feed.crash_after_storing(job)
    for max_rows in (1, 0):
        assert (
            sum(
                progress.numInputRows
                for progress in job.drain(feed.checkpoint).recentProgress
            )
            <= max_rows
        )
        assert collect_rows(job.read(), "value") == [(1,), (2,), (3,)]


def test_running_query_ingests_new_messages(feed):
    job = ingest.ingest(feed.messages, feed.output, f"{feed.output}-rejects")
    query = job.start(feed.checkpoint, timedelta(seconds=1))
    try:
        feed.deliver((0, 1))
        query.processAllAvailable()
        assert query.isActive and collect_rows(job.read(), "value") == [(1,)]
    finally:
        query.stop()


def test_redeliveries_are_deduplicated_across_batches(feed):
    job = ingest.drop_redeliveries(feed.messages, feed.output)
    feed.deliver((0, 1), (0, 1), (0, 2))
    feed.crash_after_storing(job)
    feed.deliver((0, 1), (0, 3))
    job.drain(feed.checkpoint)
    assert feed.drain(job, "seq") == [(100,), (102,), (201,)]


def test_latest_values_applies_corrections_and_ignores_older_points(feed):
    feed.deliver((10, 1))
    feed.deliver((10, 2), (5, 3))
    job = aggregates.latest_values(feed.points, feed.output)
    assert feed.drain(job, "ts", "value") == [(timestamp_at(10), 2)]


def test_replayed_batch_is_counted_once(feed):
    job = aggregates.histogram(feed.points, [1], feed.output)
    feed.deliver((0, 1), (0, 1), (0, 2))
    feed.crash_after_storing(job)
    assert feed.drain(job, "le", "n_cumulative") == [("+Inf", 3), ("1", 2)]


def test_basic_stats_includes_arbitrarily_late_points(feed):
    points = aggregates.distinct_points(feed.messages)
    job = aggregates.basic_stats(points, PERIOD, feed.output)
    feed.deliver((0, 1), (90_000, 5))
    job.drain(feed.checkpoint)
    feed.deliver((0, 1), (0, 3))
    assert feed.drain(job, "period_start", "n_points") == [
        (MONDAY, 2),
        (timestamp_at(90_000), 1),
    ]


def test_late_point_can_evict_series_from_top_k(feed):
    job = aggregates.top_k(
        aggregates.distinct_points(feed.messages, field="n"), 1, feed.output
    )
    feed.deliver((0, 10), (90_000, 1))
    feed.deliver((0, 8), server="b")
    feed.deliver((1, 0))
    assert [row[1:] for row in feed.drain(job, "day", "platform", "mean_value")] == [
        ("b", 8),
        ("a", 1),
    ]


def test_late_points_update_and_retract_rates_across_midnight(feed):
    job = sequences.derivative(feed.points, PERIOD, feed.output)
    feed.deliver((-300, 0), (20, 640))
    assert feed.drain(job, "period_start", "rate") == [(MONDAY, 2)]
    feed.deliver((-300, 320))
    feed.crash_after_storing(job)
    assert feed.drain(job, "period_start", "rate") == [(MONDAY, 1)]
    feed.deliver((-290, 370))
    assert feed.drain(job, "period_start", "rate") == [(timestamp_at(-300), 5)]


def test_late_points_merge_and_extend_runs_across_midnight(feed):
    job = sequences.final_values(feed.points, feed.output)
    feed.deliver((-300, 1), (300, 2), (901, 3))
    assert len(feed.drain(job)) == 3
    feed.deliver((0, 4))
    feed.crash_after_storing(job)
    job.drain(feed.checkpoint)
    feed.deliver((-600, 5), (300, 6))
    assert feed.drain(job, "run_start", "ts", "value") == [
        (timestamp_at(-600), timestamp_at(300), 6),
        (timestamp_at(901), timestamp_at(901), 3),
    ]


def test_repeat_suppression_recovers_from_crash_between_output_and_state_writes(
    feed, monkeypatch
):
    job = sequences.suppress_repeats(feed.points, feed.output)
    feed.deliver((0, 1), (10, 1))
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", lambda *_: None)
        feed.crash_after_storing(job)
    job.drain(feed.checkpoint)
    feed.deliver((599, 1), (600, 1), (5, 2), (604, 2), (605, 2))
    assert feed.drain(job, "seq") == [(100,), (201,), (202,), (204,)]


def suppress_feed_repeats(arriving, output):
    return sequences.suppress_repeats(
        messages.to_points(messages.decode(arriving)), output
    )


@pytest.mark.parametrize(
    ("build", "n_passed"), [(suppress_feed_repeats, 6), (ingest.drop_redeliveries, 2)]
)
def test_output_is_independent_of_micro_batch_boundaries(
    spark, tmp_path, build, n_passed
):
    payload_col = lit([make_payload(MONDAY, n=n) for n in (1, 2)])[col("id") % 2]
    messages_df = spark.range(6, numPartitions=3).withColumns(
        {"topic": lit("stats/social/a"), "payload": payload_col}
        | dict.fromkeys(["target_id", "snapshot_id"], col("id"))
    )
    Feed(spark, tmp_path / "feed").publish(messages_df)
    results = []
    for max_files in (1, None):
        stream_df = read_parquet_stream(
            spark, tmp_path / "feed", schemas.MESSAGES, max_files
        )
        job = build(stream_df, f"{tmp_path}/output-{max_files}")
        job.drain(f"{tmp_path}/progress-{max_files}")
        results.append(collect_rows(job.read(), "seq"))
    assert results[0] == results[1] and len(results[0]) == n_passed
