"""The message feed: a directory that collectors append to and ingest jobs read."""

import logging
import re
import time
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, lit, xxhash64

from uptake.operators.distribution import increasing_ids_after
from uptake.schemas import MESSAGES
from uptake.sources.filesystem import Folder

logger = logging.getLogger(__name__)

# Columns supplied by the publisher. The IDs record lineage and are not read during ingestion.
PUBLISHED_COLUMNS = ("topic", "payload", "target_id", "snapshot_id")
SCHEMA = f"{MESSAGES}, target_id bigint, snapshot_id bigint"

DELIVERY_NAME = re.compile(r"delivery-(?P<last_seq>\d{19})-(?P<key>.+)")

MAX_KAFKA_PARTITIONS = 2**16


class PublishError(RuntimeError):
    """The staged messages do not match the input. None of them become visible to readers."""


class DeliverySummary(NamedTuple):
    """The row count and order-independent checksum of a set of messages."""

    n_messages: int
    checksum: int


class Feed:
    """A Parquet directory of messages. Each delivery is committed atomically as a subdirectory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def read(self, delivery: str = "") -> DataFrame:
        """Read all messages, or only those of the given delivery."""
        reader = self.spark.read.schema(SCHEMA).option("recursiveFileLookup", "true")
        return reader.parquet(self.folder / delivery)

    def publish(self, messages: DataFrame, key: str | None = None) -> str:
        """Append messages as one delivery and return its name.

        The files are staged, read back and validated against the input before being committed.
        `key` is an idempotency key: the delivery is skipped if the feed already has it. It defaults
        to the messages' checksum, so reruns add no duplicates and new data is not dropped.
        """
        existing = [
            match
            for match in map(DELIVERY_NAME.fullmatch, self.folder.names())
            if match
        ]
        last_seq = max((int(delivery["last_seq"]) for delivery in existing), default=0)
        observation = Observation()
        sequenced_df = messages.select(
            increasing_ids_after(last_seq).alias("seq"),
            current_timestamp().alias("received_at"),
            *PUBLISHED_COLUMNS,
        )
        with self.folder.draft() as staging_dir:
            sequenced_df.observe(observation, *_summary_columns()).write.parquet(
                self.folder / staging_dir
            )
            expected = _to_summary(observation.get)
            key = key or f"{expected.checksum:016x}"
            for delivery in existing:
                if delivery["key"] == key:
                    logger.info(
                        "these messages are already in %s", self.folder / delivery[0]
                    )
                    return delivery[0]
            actual = (
                self.read(staging_dir)
                .agg(*_summary_columns(), F.max("seq").alias("seq"))
                .first()
            )
            if _to_summary(actual) != expected:
                raise PublishError(
                    f"sent {expected} to {self.folder.path}, found {_to_summary(actual)}"
                )
            name = f"delivery-{actual['seq'] or last_seq:019d}-{key}"
            self._show(staging_dir, name)
        logger.info(
            "published %d messages as %s", expected.n_messages, self.folder / name
        )
        return name

    def forward(self, df: DataFrame, key: str, order: str = "seq") -> None:
        """Append rows unchanged, range-partitioned by `order`. Each `key` is committed once."""
        with self.folder.draft() as staging_dir:
            df.repartitionByRange(order).write.parquet(self.folder / staging_dir)
            self._show(staging_dir, f"forwarded-{key}")

    def _show(self, staging_dir: str, name: str) -> None:
        """Set file modification times in task order, which is `seq` order, then commit.

        The streaming file source reads the oldest files first, so micro-batches follow `seq`
        regardless of batch boundaries.
        """
        mtime_ms = 0
        for file_name in sorted(
            self.folder.names(staging_dir), key=lambda n: (int(n.split("-")[1]), n)
        ):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 10**6)
            self.folder.set_modified(f"{staging_dir}/{file_name}", mtime_ms)
        self.folder.publish(staging_dir, name)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema, for a Kafka-backed feed.

    The record key is the message topic, so each topic stays in one Kafka partition, where offsets
    preserve arrival order.
    """
    return records.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("seq"),
        coalesce(col("key").cast("string"), lit("")).alias("topic"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("received_at"),
    )


def _summary_columns() -> list[Column]:
    row_hash = xxhash64(*PUBLISHED_COLUMNS).cast("decimal(28,0)")
    return [count("*").alias("n_messages"), F.sum(row_hash).alias("checksum")]


def _to_summary(totals: Row | Mapping) -> DeliverySummary:
    return DeliverySummary(totals["n_messages"], int(totals["checksum"] or 0) % 2**64)
