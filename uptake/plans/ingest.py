"""Batch ingestion of messages into the time series store."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from uptake.operators.distribution import cached
from uptake.operators.messages import (
    DecodingConfig,
    decode,
    filter_rejected,
    to_points,
    clear_accepted_raw_text,
)
from uptake.operators.series import repartition_by_time, current_points
from uptake.schemas import MESSAGES
from uptake.sources.point_store import PointStore
from uptake.sources.tables import WRITE_COLUMNS, Batch, Part, Table

REJECTS_SCHEMA = f"{MESSAGES}, reason string"


@contextmanager
def decoded_points(
    messages: DataFrame,
    quarantine: str,
    decoding: DecodingConfig,
    batch: Batch | None = None,
) -> Iterator[DataFrame]:
    """Decode and cache messages, quarantine the rejected ones, and yield the accepted points."""
    with cached(clear_accepted_raw_text(decode(messages, decoding))) as decoded:
        quarantine_table = Table(messages.sparkSession, quarantine, REJECTS_SCHEMA)
        if batch:
            quarantine_table.append(filter_rejected(decoded), batch)
        else:
            quarantine_table.append_new(filter_rejected(decoded), ["seq", "topic"])
        yield to_points(decoded, decoding)


def quarantine_messages(
    messages: DataFrame, quarantine: str, decoding: DecodingConfig = DecodingConfig()
) -> Table:
    """Quarantine messages that produce no points, without ingesting the valid ones."""
    quarantine_table = Table(messages.sparkSession, quarantine, REJECTS_SCHEMA)
    quarantine_table.append_new(
        filter_rejected(decode(messages, decoding)), ["seq", "topic"]
    )
    return quarantine_table


def ingest(
    messages: DataFrame,
    store: str,
    quarantine: str,
    decoding: DecodingConfig = DecodingConfig(),
) -> PointStore:
    """Append the points from all messages to the store, each with its message's `seq`.

    Late and redelivered messages are kept. Rows already in the store are skipped, so the job can
    safely be rerun as the feed grows.
    """
    point_store = PointStore(messages.sparkSession, store)
    with decoded_points(messages, quarantine, decoding) as points:
        point_store.add_writes(points)
    return point_store


def merge_backlog(
    messages: DataFrame,
    store: str,
    quarantine: str,
    decoding: DecodingConfig = DecodingConfig(),
) -> list[Part]:
    """Upsert points, field by field, from messages whose `seq` is independent of the store's.

    Incoming points are deduplicated by highest `seq` and always take precedence over stored points.
    The write is atomic. Returns the parts written.
    """
    with decoded_points(messages, quarantine, decoding) as points:
        incoming = current_points(repartition_by_time(points), within=["day"])
        return PointStore(messages.sparkSession, store).merge(incoming, arranged=True)


def replay_quarantine(
    spark: SparkSession,
    quarantine: str,
    store: str,
    decoding: DecodingConfig = DecodingConfig(),
) -> PointStore:
    """Reprocess quarantined messages, for example after adding a subscription.

    Messages that now decode are written to the store before they are removed from quarantine.
    """
    quarantine_table = Table(spark, quarantine, REJECTS_SCHEMA)
    point_store = PointStore(spark, store)
    parts = quarantine_table.parts()
    with cached(
        decode(quarantine_table.scan(parts).drop("reason", *WRITE_COLUMNS), decoding)
    ) as decoded:
        point_store.add_writes(to_points(decoded, decoding))
        quarantine_table.replace(filter_rejected(decoded), parts)
    return point_store
