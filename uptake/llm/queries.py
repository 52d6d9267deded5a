"""Queries that run each corpus operator with production settings on a table in a data directory."""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from uptake.llm import (
    bpe,
    corpus,
    exact_dedup,
    licenses,
    mixing,
    passages,
    repeats,
    simhash,
    top_k,
    toxicity,
    url_filter,
)
from uptake.llm.vocabulary import Vocabulary
from uptake.queries.statements import load_statements
from uptake.sources.filesystem import scratch_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

SIMHASH_SHINGLE_WORDS, SIMHASH_DISTANCE = 3, 3

URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)

# Numeric suffixes of the sources (src0, src1, ...) in each domain.
DOMAIN_SOURCES = {
    "web": range(0, 10),
    "forums": range(10, 14),
    "books": range(14, 18),
    "science": range(18, 20),
}
RECIPE = mixing.Recipe(
    domains={
        f"src{n}": domain
        for domain, source_ids in DOMAIN_SOURCES.items()
        for n in source_ids
    },
    weights={
        "domain": {"web": 40, "forums": 10, "books": 30, "science": 20},
        "lang": {"en": 45, "de": 20, "fr": 20, "es": 15},
    },
    share=0.8,
    max_epochs=2,
    seed=1,
)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte substrings."""
    return repeats.remove_duplicate_substrings(
        corpus.read(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's passages of 50+ words with a near duplicate in an earlier document."""
    return passages.remove_repeated_passages(
        corpus.read(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("passages").cast("long").alias("n_passages"),
        array_sort(array_distinct("passages.source_id")).alias("source_ids"),
        sha2("kept", 256).alias("kept_sha256"),
        "passages",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences mentioned in each document."""
    return licenses.scan_licenses(corpus.read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    documents = corpus.read(spark, data_dir, "documents")
    model = train_toxicity_model(documents, corpus.read(spark, data_dir, "labels"))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.judge(documents).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train and calibrate a toxicity model, excluding the held-out labels."""
    return toxicity.train(documents, labels.where(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times each document appears in the training mixture."""
    return mixing.select(corpus.read(spark, data_dir, "documents"), RECIPE)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_documents(corpus.read(spark, data_dir, "documents")).drop("ids")


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per input row with `doc_id`, the token `ids`, and their count and digests.

    Null texts are treated as empty. Duplicate rows and rows with a null id are encoded like any
    other, and other columns are ignored. The rank file is read from `tokenizer_dir`, which defaults
    to $TOKENIZER_DIR.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    vocabulary = Vocabulary.from_file(tokenizer_path / RANK_FILE)
    encoded = bpe.with_digests(bpe.encode(col("text"), vocabulary), vocabulary)
    return documents.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the rules, falling back to the model."""
    pages = corpus.read(spark, data_dir, "pages")
    return url_filter.judge(
        pages, URL_RULES, url_filter.train(url_filter.load_seed_labels(spark))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 3."""
    documents = corpus.read(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(
        documents, SIMHASH_SHINGLE_WORDS, SIMHASH_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among all documents with identical text."""
    source_path = f"{data_dir}/documents.parquet"
    state_dir = scratch_folder(spark, "exact-dedup").path
    deduplicator = exact_dedup.Deduplicator(
        corpus.configure_session(spark), source_path, state_dir
    )
    return (
        deduplicator.catch_up()
        .decisions()
        .drop("locator")
        .withColumnRenamed("digest", "text_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by quantized inner product."""
    vectors = top_k.quantize_embeddings(
        corpus.read(spark, data_dir, "embeddings"), scale=64
    )
    return top_k.top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def get_reference_sql() -> dict[str, str]:
    """Load independent DuckDB SQL reference implementations of some queries, keyed by name."""
    return load_statements(files("uptake.llm") / "sql")
