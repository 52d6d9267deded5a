"""Queries that replay a stored table through a streaming job.

Rows are written to the stream's source directory in chunks. After each chunk, the job resumes from
its checkpoint, processes all available data and stops, as it would under a scheduler.
"""

from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from uptake import schemas
from uptake.functions.periods import timestamp_literal
from uptake.operators import messages, series
from uptake.queries.settings import HISTOGRAM_BOUNDS, HISTOGRAM_FIELDS
from uptake.sources.feed import Feed
from uptake.sources.filesystem import scratch_folder
from uptake.sources.inputs import Inputs
from uptake.streaming import aggregates, ingest, sequences
from uptake.streaming.runner import Job, split_into_chunks, read_parquet_stream

LIVE_PERIOD = timedelta(seconds=30)
DOWNTIME_START = datetime(2024, 1, 22, tzinfo=UTC)

BuildJob = Callable[[DataFrame, str], Job]


def _replay(
    spark: SparkSession, instalments: Iterable[DataFrame], schema: str, build: BuildJob
) -> DataFrame:
    out = scratch_folder(spark, "replay")
    job = build(read_parquet_stream(spark, out / "arrivals", schema), out / "output")
    for chunk_id, chunk in enumerate(instalments):
        Feed(spark, out / "arrivals").forward(
            chunk, str(chunk_id), order=chunk.columns[0]
        )
        job.drain(out / "progress")
    return job.read()


def _replay_feed(spark: SparkSession, data_dir: str, build: BuildJob) -> DataFrame:
    chunks = split_into_chunks(Inputs(spark, data_dir).messages, "seq")
    return _replay(spark, chunks, schemas.MESSAGES, build)


def _decode_points(feed: DataFrame) -> DataFrame:
    return messages.to_points(messages.decode(feed))


def _ingest(feed: DataFrame, output: str) -> Job:
    return ingest.ingest(feed, f"{output}/store", f"{output}/quarantine")


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the feed as a stream and archive every message, with its topic, to a table."""
    return _replay_feed(spark, data_dir, ingest.archive_messages)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into the store as it arrives."""
    return _replay_feed(spark, data_dir, _ingest)


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, stop, then resume to process the backlog. Return one value per point."""
    feed = Inputs(spark, data_dir).messages
    before_downtime = feed.received_at < timestamp_literal(DOWNTIME_START)
    chunks = [feed.where(before_downtime), feed.where(~before_downtime)]
    return series.count_writes(_replay(spark, chunks, schemas.MESSAGES, _ingest))


def stream_publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counters as snapshots arrive and return the counters written to the feed."""
    inputs = Inputs(spark, data_dir)

    def build_job(snapshots: DataFrame, output: str) -> Job:
        feed_path = f"{output}/feed"
        quarantine_path = f"{output}/quarantine"
        return ingest.publish_snapshots(
            snapshots, inputs.targets, feed_path, quarantine_path
        )

    chunks = split_into_chunks(inputs.snapshots, "fetched_at")
    published = messages.with_members(
        _replay(spark, chunks, schemas.SNAPSHOTS, build_job)
    )
    counters = explode(messages.numeric_fields("bigint")).alias("field", "value")
    return published.select(
        "snapshot_id", "topic", messages.event_time().alias("ts"), counters
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once feed so each distinct message is emitted exactly once."""
    return _replay_feed(spark, data_dir, ingest.drop_redeliveries)


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of each field's latest value."""

    def build_job(feed: DataFrame, output: str) -> Job:
        return aggregates.latest_values(_decode_points(feed), output)

    return _replay_feed(spark, data_dir, build_job)


def stream_basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's count, min, max, mean, sum and dispersion per 30-second window."""

    def build_job(feed: DataFrame, output: str) -> Job:
        return aggregates.basic_stats(
            aggregates.distinct_points(feed), LIVE_PERIOD, output
        )

    return _replay_feed(spark, data_dir, build_job)


def stream_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running histogram of open issues, active users and ranks that is never reset."""

    def build_job(feed: DataFrame, output: str) -> Job:
        points = series.filter_fields(_decode_points(feed), *HISTOGRAM_FIELDS)
        return aggregates.histogram(points, HISTOGRAM_BOUNDS, output)

    return _replay_feed(spark, data_dir, build_job)


def stream_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live leaderboard of each day's top ten series by stars."""

    def build_job(feed: DataFrame, output: str) -> Job:
        return aggregates.top_k(
            aggregates.distinct_points(feed, field="stars"), 10, output
        )

    return _replay_feed(spark, data_dir, build_job)


def stream_derivative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's per-second rate of change over 30-second windows."""

    def build_job(feed: DataFrame, output: str) -> Job:
        return sequences.derivative(_decode_points(feed), LIVE_PERIOD, output)

    return _replay_feed(spark, data_dir, build_job)


def stream_final_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a field's last value whenever it has been inactive for five minutes."""

    def build_job(feed: DataFrame, output: str) -> Job:
        return sequences.final_values(_decode_points(feed), output)

    return _replay_feed(spark, data_dir, build_job)


def stream_suppress_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppress unchanged values in the stream for up to ten minutes at a time."""

    def build_job(feed: DataFrame, output: str) -> Job:
        return sequences.suppress_repeats(_decode_points(feed), output)

    return _replay_feed(spark, data_dir, build_job)
