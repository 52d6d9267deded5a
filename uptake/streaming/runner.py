"""Utilities for running streaming queries and replaying stored data through them."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from uptake.functions.periods import to_whole_seconds
from uptake.operators.distribution import estimated_bytes
from uptake.sources.filesystem import Folder
from uptake.sources.tables import Batch

FLUSH_INTERVAL = timedelta(seconds=10)
MAX_FILES_PER_BATCH = 1000

MIN_REPLAY_CHUNKS = 3
BYTES_PER_REPLAY_CHUNK = 64 * 2**30

# By default, Spark silently skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

ADAPTIVE_EXECUTION = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class Job:
    """A stream, a handler for each micro-batch's new or updated rows, and a reader for the output.

    Progress is saved in a checkpoint directory. After a crash, Spark replays the last batch with
    the same ID. Tables commit each `Batch` only once, which gives exactly-once semantics.

    Set `is_queue` if the source only exposes its next batch after the previous one is stored.
    """

    stream: DataFrame
    store_batch: Callable[[DataFrame, Batch], None]
    read: Callable[[], DataFrame]
    is_queue: bool = False

    def start(
        self, checkpoint: str, flush_interval: timedelta = FLUSH_INTERVAL
    ) -> StreamingQuery:
        """Run in the background until stopped, triggering a micro-batch every `flush_interval`."""
        trigger_interval = f"{to_whole_seconds(flush_interval)} seconds"
        return self._writer(checkpoint).trigger(processingTime=trigger_interval).start()

    def drain(self, checkpoint: str) -> StreamingQuery:
        """Process all data available since the last checkpoint, then stop."""
        trigger_args = (
            {"processingTime": "0 seconds"} if self.is_queue else {"availableNow": True}
        )
        query = self._writer(checkpoint).trigger(**trigger_args).start()
        try:
            if self.is_queue:
                query.processAllAvailable()
            else:
                query.awaitTermination()
        finally:
            query.stop()
        return query

    def _writer(self, checkpoint: str) -> DataStreamWriter:
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self._handle)
        return writer.option("checkpointLocation", checkpoint)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Stateful queries disable AQE, but writes need it to split skewed day partitions.
        original_aqe = spark.conf.get(ADAPTIVE_EXECUTION)
        spark.conf.set(ADAPTIVE_EXECUTION, "true")
        try:
            self.store_batch(batch_df, Batch(query_id, batch_id))
        finally:
            spark.conf.set(ADAPTIVE_EXECUTION, original_aqe)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in a directory, such as the feed, as a stream.

    Each micro-batch reads at most `max_files` files, oldest first. For a feed, this is `seq` order.
    """
    Folder(spark, folder).create()
    reader = spark.readStream.schema(schema).option("maxFileAge", UNLIMITED_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(str(folder), recursiveFileLookup=True)


def split_into_chunks(df: DataFrame, order_col: str) -> Iterator[DataFrame]:
    """Split `df` for replay into consecutive ranges of a non-null numeric or timestamp column."""
    num_chunks = max(
        MIN_REPLAY_CHUNKS, ceil(estimated_bytes(df) / BYTES_PER_REPLAY_CHUNK)
    )
    quantiles = [index / num_chunks for index in range(1, num_chunks)]
    bounds = (
        df.agg(percentile_approx(order_col, quantiles, 100 * num_chunks)).first()[0]
        or []
    )
    for lower, upper in pairwise([None, *sorted(set(bounds)), None]):
        above_lower = lit(True) if lower is None else col(order_col) > lower
        yield df.where(
            above_lower if upper is None else above_lower & (col(order_col) <= upper)
        )
