"""From raw documents to a tokenized training mixture.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

TABLES contains `documents.parquet` and `labels.parquet`. Each stage reads the previous stage's full
output and is materialized as Parquet, so losing an executor never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from uptake.llm import corpus, exact_dedup, mixing, queries, simhash
from uptake.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's toxicity threshold.

    The full text is scored, with null treated as empty. A null language uses the default threshold.
    Duplicate rows and rows with a null id are scored independently. Extra columns pass through, and
    empty input produces empty output.
    """
    return queries.train_toxicity_model(
        docs, corpus.read(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    The full text is compared, with null treated as empty. Duplicate rows collapse to one. A row
    with a null id is kept only if no matching row has an id. Extra columns pass through, and empty
    input produces empty output.
    """
    corpus.configure_session(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of SimHash near-duplicates.

    The full text is fingerprinted; null and blank texts have fingerprint zero. Tied rows collapse
    to one, and a row with a null id is kept only if no row in its group has an id. Extra columns
    pass through, and empty input produces empty output.
    """
    corpus.configure_session(spark)
    return simhash.drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. Documents from upsampled sources get one row per epoch.

    Tokens are counted over the full text, with null counting as zero. A null language or source is
    its own node in the mixture tree. Rows that share an id within a leaf are sampled together, and
    rows with a null id are sampled by text. Extra columns pass through, and empty input produces
    empty output.
    """
    corpus.configure_session(spark)
    return mixing.mix(docs, queries.RECIPE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    The full text is encoded; null and empty texts produce no tokens. Duplicate rows and rows with a
    null id each produce an output row. Extra columns are dropped, and empty input produces empty
    output.
    """
    corpus.configure_session(spark)
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final materialized result.

    Every stage treats null text as empty and accepts empty input, and all but the last pass extra
    columns through. Duplicate rows are removed by the exact deduplication stage.
    """
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the tokenized mixture")
    arguments = parser.parse_args()
    with build_session() as session:
        run(session, arguments.tables).write.parquet(arguments.output)
