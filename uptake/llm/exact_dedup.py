"""Streaming exact deduplication with keyed state that never expires.

For each digest, Spark's RocksDB state store holds the id and *locator* (file and row) of the first
document seen, but not its text. A document that matches a known digest is compared byte by byte
with the text at that locator. Each micro-batch writes its results to its own ledger, so a run can
stop at any point and a later run resumes with the files that have arrived since.
"""

from collections.abc import Callable
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    sha2,
    struct,
)

from uptake.llm.corpus import temporary_conf, stored, text_bytes
from uptake.operators.distribution import join_lookup
from uptake.sources.filesystem import Folder, escape_glob, scratch_folder

TEXTS_SCHEMA = "doc_id long, text string"
LOCATOR_SCHEMA = "struct<row: long, file: string>"
LEDGER_SCHEMA = f"doc_id long, digest string, locator {LOCATOR_SCHEMA}, first_id long, other_text binary"

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest function."""
    return sha2(text, 256)


class Deduplicator:
    """Deduplicates the Parquet files at `source`, checkpointing progress in `state_folder`.

    Texts are compared in full, regardless of length, after ASCII lowercasing; null is treated as
    empty. Files may be added to `source` but must not be modified or deleted, because locators
    point into them. The result does not depend on the collision resistance of `digest`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = str(source).rstrip("/")
        self.digest = digest
        self.folder = Folder(spark, state_folder)

    def catch_up(self, bytes_per_batch: int = 2**40) -> "Deduplicator":
        """Ingest all unprocessed files in micro-batches of about `bytes_per_batch` bytes."""
        incoming = (
            self.spark.readStream.schema(TEXTS_SCHEMA)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(_to_literal_glob(self.source))
            .select(
                "doc_id",
                self.digest(_normalize_text()).alias("digest"),
                _build_locator(),
            )
        )
        # Order by batch timestamp first, so a later document never replaces the one in state.
        first_seen = (
            incoming.withColumn("seen_at", current_timestamp())
            .groupBy("digest")
            .agg(F.min(struct("seen_at", "doc_id", "locator")).alias("first"))
        )
        with temporary_conf(self.spark, STATE_STORE_CONF):
            query = (
                incoming.unionByName(first_seen, allowMissingColumns=True)
                .writeStream.outputMode("update")
                .option("checkpointLocation", self.folder / "checkpoint")
                .foreachBatch(self._record)
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()
        return self

    def ledger(self) -> DataFrame:
        """Return every ingested row with `first_id`, the first document seen with its digest.

        `other_text` is null unless the row's bytes differ from that document's (a hash collision).
        """
        batch_paths = [
            self.folder / f"ledger/{name}" for name in self.folder.names("ledger")
        ]
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*batch_paths)

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator` per ingested row.

        Exactly one row is kept per group of equal texts, and it has the largest id. Repeated rows
        are counted separately, and a row with a null id is kept only if all ids in its group are null.
        """
        group_key = struct("digest", "other_text").alias("group")
        entries = self.ledger().select(group_key, "doc_id", "locator")
        duplicate_groups = (
            entries.groupBy("group")
            .agg(
                F.max(struct("doc_id", "locator")).alias("stays"),
                count("*").alias("size"),
            )
            .where("size > 1")
        )
        canonical = coalesce("stays", struct("doc_id", "locator"))
        return join_lookup(
            entries, stored(duplicate_groups, "copy-groups"), "group", "locator"
        ).select(
            "doc_id",
            canonical["doc_id"].alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (canonical["locator"] == col("locator")).alias("kept"),
            "group.digest",
            "locator",
        )

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Check a micro-batch's digest matches for collisions and write its ledger idempotently."""
        batch = stored(batch, "arrivals")
        ledger_path = f"ledger/{batch_id}"
        if self.folder.exists(ledger_path):
            return
        first_seen = batch.where("first IS NOT NULL").select(
            "digest",
            col("first.doc_id").alias("first_id"),
            col("first.locator").alias("first"),
        )
        incoming = batch.where("first IS NULL").drop("first")
        incoming = stored(
            join_lookup(incoming, first_seen, "digest", "locator"), "hits"
        )
        matches = incoming.where("locator != first").select("locator", "first")
        texts = _fetch_texts(
            matches.select(explode(array("locator", "first")).alias("locator"))
        )
        # Avoid broadcasting: duplicates compress so well that file size understates their real size.
        collisions = (
            join_lookup(
                matches,
                texts.toDF("first", "first_text"),
                "first",
                "locator",
                broadcast_limit=0,
            )
            .join(texts.hint("merge"), "locator")
            .where(~col("text").eqNullSafe(col("first_text")))
            .select("locator", col("text").alias("other_text"))
        )
        entries = incoming.drop("first").join(collisions, "locator", "left")
        self.folder.create("ledger")
        with self.folder.draft() as staging_dir:
            entries.write.parquet(self.folder / staging_dir)
            self.folder.publish(staging_dir, ledger_path)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents with a `Deduplicator`, preserving all columns regardless of name."""
    spark = documents.sparkSession
    folder = scratch_folder(documents.sparkSession, "exact-dedup")
    other_columns = [name for name in documents.columns if name != "text"]
    staged = documents.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        struct(*map(_quote_identifier, other_columns)).alias("others"),
    )
    staged.write.parquet(folder / "documents", compression="zstd")
    decisions = (
        Deduplicator(spark, folder / "documents", folder / "state")
        .catch_up()
        .decisions()
    )
    return (
        spark.read.schema(staged.schema)
        .parquet(folder / "documents")
        .select("text", "others", _build_locator())
        .join(decisions.where("NOT kept"), "locator", "left_anti")
        .select("text", "others.*")
        .select(*map(_quote_identifier, documents.columns))
    )


def _fetch_texts(locators: DataFrame) -> DataFrame:
    """Fetch the normalized `text` at each distinct `locator`, reading only the referenced files."""
    files = [
        unquote(row.file)
        for row in locators.select("locator.file").distinct().collect()
    ]
    documents = locators.sparkSession.read.schema(TEXTS_SCHEMA).parquet(
        *map(_to_literal_glob, files)
    )
    matched = documents.select(_build_locator(), "text").join(
        locators.distinct(), "locator", "left_semi"
    )
    return stored(
        matched.select("locator", _normalize_text().alias("text")), "hit-texts"
    )


def _normalize_text() -> Column:
    """Return `text` as ASCII-lowercased bytes. Uses Arrow, which is much faster than `translate`."""

    @arrow_udf("binary")
    def lowercase_ascii(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())).view(
            pa.binary()
        )

    return lowercase_ascii(text_bytes())


def _build_locator() -> Column:
    row_index = col("_metadata.row_index")
    file_path = col("_metadata.file_path")
    return struct(row_index.alias("row"), file_path.alias("file")).alias("locator")


def _to_literal_glob(path: str) -> str:
    """Return a glob that matches only this path, which also lets a stream read a single file."""
    parent, separator, name = escape_glob(path).rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
