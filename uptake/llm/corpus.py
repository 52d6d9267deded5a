"""Corpus table schemas and helpers shared by the corpus operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    translate,
    unhex,
    when,
)

from uptake.operators.distribution import join_lookup, materialize
from uptake.session import configure
from uptake.sources.filesystem import scratch_folder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Limit Arrow batches by bytes, since row count is a poor proxy for the size of text data.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20

# Shuffle files can be cleaned up because they are never read after a step is materialized.
MATERIALIZATION_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure a session for the corpus operators and return it."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return configure(spark)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return configure_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{table}.parquet"
    )


@contextmanager
def temporary_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to shared storage, so it survives executor loss, and read it back."""
    with temporary_conf(rows.sparkSession, MATERIALIZATION_CONF):
        return materialize(rows, purpose)


@contextmanager
def materialize_temporarily(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a large DataFrame like `stored`, but delete its files when the context exits."""
    spark = rows.sparkSession
    folder = scratch_folder(rows.sparkSession, purpose)
    with folder.draft() as staging_dir:
        path = folder / f"{staging_dir}/rows"
        with temporary_conf(spark, MATERIALIZATION_CONF):
            rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def get_texts_with_original_ids(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return each document's `text` as bytes with its `original_id`, and the total byte count.

    `original_id` is the smallest id with the same text (by SHA-256), or null if that is the
    document's own id. Rows with a null id are dropped, and duplicate ids resolve to the maximum
    text. The result is partitioned by `doc_id`, so a query shuffles the texts only once, no matter
    how often it joins them by id.
    """
    valid_docs = documents.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_bytes().alias("text")
    )
    digests = stored(
        valid_docs.select(
            "doc_id", sha2("text", 256).alias("digest"), length("text").alias("size")
        )
        .groupBy("doc_id")
        .agg(
            when(F.min("digest") == F.max("digest"), unhex(F.min("digest"))).alias(
                "digest"
            ),
            F.max("size").alias("size"),
        ),
        "digests",
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("original_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = (
        join_lookup(
            digests, stored(originals, "originals"), "digest", "doc_id", "inner"
        )
        .where("doc_id > original_id")
        .select("doc_id", "original_id")
    )
    texts = (
        valid_docs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return (
        texts.join(duplicates, "doc_id", "left"),
        digests.agg(F.sum("size")).first()[0] or 0,
    )
