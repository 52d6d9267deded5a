"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table
from uptake.llm import corpus, queries

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row first score threshold rejected toxic draw leaf domain identity budget n_epochs n_tokens key
    locator others digest kept fingerprint start data ids found host path rule vector rank count
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text that shares no word 5-gram with text from another seed."""
    rng = random.Random(seed)
    syllables = ["an", "ér", "th", "ou", "ßi", "lo", "ñe", "ka", "mu", "re", "wi", "zo"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (id, text[, lang[, source]]) tuples and add conflicting columns."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return with_conflicting_columns(
        table(corpus.configure_session(spark), corpus.SCHEMAS["documents"], padded_rows)
    )


def load_sample_texts(data_dir: str) -> dict[int, str]:
    """Load the sample texts, keyed by document id."""
    columns = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(*columns.values())}


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    connection = duckdb.connect()
    for table_name in corpus.SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(queries.get_reference_sql()[query_name]).to_arrow_table()
