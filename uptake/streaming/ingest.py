"""Streaming collection and ingestion. Each job accepts any stream with the expected schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from uptake.operators import collectors
from uptake.operators.distribution import cached
from uptake.operators.messages import DecodingConfig, message_digest
from uptake.plans.collect import snapshot_messages
from uptake.plans.ingest import decoded_points
from uptake.schemas import MESSAGE_COLUMNS
from uptake.sources.feed import Feed
from uptake.sources.point_store import PointStore, with_day
from uptake.sources.tables import Batch, Table
from uptake.streaming.runner import Job


def archive_messages(messages: DataFrame, output: str) -> Job:
    """Archive every raw incoming message in a table so it can be re-ingested later."""
    table = Table(messages.sparkSession, output, messages.schema)
    return Job(messages, table.append, table.read)


def ingest(
    messages: DataFrame,
    store_path: str,
    quarantine_path: str,
    config: DecodingConfig = DecodingConfig(),
) -> Job:
    """Decode incoming messages, append their points to the store and quarantine the rejects.

    The job is stateless and has no watermark. Messages are partitioned by event time no matter how
    late they arrive, so catching up after downtime gives the same result as an uninterrupted run.
    """
    point_store = PointStore(messages.sparkSession, store_path)

    def store_batch(batch_df: DataFrame, batch: Batch) -> None:
        with decoded_points(batch_df, quarantine_path, config, batch) as points:
            point_store.append(with_day(points), batch)

    return Job(messages, store_batch, point_store.points)


def publish_snapshots(
    snapshots: DataFrame, targets: DataFrame, feed: str, quarantine_path: str
) -> Job:
    """Publish the counters from incoming snapshots to a feed, as one delivery per micro-batch."""
    spark = snapshots.sparkSession
    sink = Feed(spark, feed)
    quarantine_table = Table(spark, quarantine_path)
    sink.folder.create()

    def store_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(collectors.extract_outcomes(batch_df, targets)) as outcomes:
            quarantine_table.append(collectors.filter_rejected(outcomes), batch)
            sink.publish(snapshot_messages(outcomes), key=str(batch))

    return Job(snapshots, store_batch, sink.read)


def drop_redeliveries(messages: DataFrame, feed: str) -> Job:
    """Deduplicate messages by topic and payload, forwarding each first delivery to another feed.

    `dropDuplicates` would keep an arbitrary duplicate within a batch, so the minimum `seq` is
    aggregated instead. A message is new if it was first and last seen in the same batch. Every
    message digest stays in the state store so that arbitrarily late redeliveries are detected.
    """
    sink = Feed(messages.sparkSession, feed)
    sink.folder.create()
    is_new = F.min("batch_time") == F.max("batch_time")
    first_deliveries = (
        messages.withColumn("batch_time", current_timestamp())
        .groupBy(message_digest())
        .agg(F.min("seq").alias("first"), is_new.alias("is_new"))
        .where("is_new")
        .select("first")
    )
    combined = messages.select(*MESSAGE_COLUMNS).unionByName(
        first_deliveries, allowMissingColumns=True
    )

    def store_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            first_seqs = batch_df.selectExpr("first AS seq").dropna()
            sink.forward(
                batch_df.drop("first").join(first_seqs, "seq", "left_semi"),
                key=str(batch),
            )

    return Job(combined, store_batch, lambda: sink.read().select(*MESSAGE_COLUMNS))
