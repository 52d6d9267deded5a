"""CLI subcommands for the corpus operators. Each reads Parquet and prints or saves its result."""

import json
from argparse import Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from uptake import cli
from uptake.cli.options import (
    OPTIONAL_OUTPUT,
    Commands,
    option,
    print_or_save,
    required_option,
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

COMMANDS = Commands()

DOCUMENT_OPTIONS = (
    required_option("--documents", "table of doc_id and text"),
    OPTIONAL_OUTPUT,
)
RANKS = required_option(
    "--ranks", "the vocabulary's rank file", type=Vocabulary.from_file
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand, in the given session or in a new one that is stopped afterwards."""
    parser = cli.build_parser(
        "uptake.llm", "Prepare a text corpus for training.", COMMANDS
    )
    cli.run_command(parser.parse_args(argv), spark)


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return corpus.configure_session(spark).read.parquet(path)


@COMMANDS.add(
    "remove-repeats",
    *DOCUMENT_OPTIONS,
    option("--length", "bytes in a repeat", type=int, default=100),
)
def remove_repeats(spark: SparkSession, args: Namespace) -> None:
    """Remove substrings that already occurred earlier in the corpus."""
    print_or_save(
        repeats.remove_duplicate_substrings(
            _read_table(spark, args.documents), args.length
        ),
        args,
    )


@COMMANDS.add(
    "remove-passages",
    *DOCUMENT_OPTIONS,
    option("--min-words", "words in the shortest passage", type=int, default=50),
    option(
        "--similarity", "least Jaccard similarity of shingles", type=float, default=0.8
    ),
)
def remove_passages(spark: SparkSession, args: Namespace) -> None:
    """Remove passages that are near-duplicates of text in an earlier document."""
    config = passages.MatchConfig(min_words=args.min_words, similarity=args.similarity)
    print_or_save(
        passages.remove_repeated_passages(_read_table(spark, args.documents), config),
        args,
    )


@COMMANDS.add("scan-licenses", *DOCUMENT_OPTIONS)
def scan_licenses(spark: SparkSession, args: Namespace) -> None:
    """List the licenses that each document mentions."""
    print_or_save(licenses.scan_licenses(_read_table(spark, args.documents)), args)


@COMMANDS.add(
    "drop-toxic",
    *DOCUMENT_OPTIONS,
    required_option("--labels", "table of doc_id and toxic"),
)
def drop_toxic(spark: SparkSession, args: Namespace) -> None:
    """Train a toxicity classifier and drop documents at or above their language's threshold."""
    documents = _read_table(spark, args.documents)
    print_or_save(
        toxicity.train(documents, _read_table(spark, args.labels)).drop_toxic(
            documents
        ),
        args,
    )


@COMMANDS.add(
    "find-copies",
    *DOCUMENT_OPTIONS,
    required_option("--state", "folder that remembers earlier runs"),
)
def deduplicate_incrementally(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate files added since the last run and report keep/drop for every document."""
    deduplicator = exact_dedup.Deduplicator(
        corpus.configure_session(spark), args.documents, args.state
    )
    print_or_save(deduplicator.catch_up().decisions(), args)


@COMMANDS.add(
    "drop-near-copies",
    *DOCUMENT_OPTIONS,
    option("--shingle-words", "words in a shingle", type=int, default=3),
    option(
        "--max-distance",
        "bits in which linked fingerprints may differ",
        type=int,
        default=3,
    ),
)
def drop_near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each cluster of SimHash near-duplicates."""
    documents = _read_table(spark, args.documents)
    deduplicated_df = simhash.drop_near_duplicates(
        documents, args.shingle_words, args.max_distance
    )
    print_or_save(deduplicated_df, args)


@COMMANDS.add(
    "mix",
    *DOCUMENT_OPTIONS,
    required_option("--recipe", "JSON file with the fields of a Recipe", type=Path),
)
def mix_documents(spark: SparkSession, args: Namespace) -> None:
    """Sample documents by language and source according to a recipe's weights and budget."""
    recipe = mixing.Recipe(**json.loads(args.recipe.read_bytes()))
    print_or_save(mixing.mix(_read_table(spark, args.documents), recipe), args)


@COMMANDS.add("encode", *DOCUMENT_OPTIONS, RANKS)
def encode(spark: SparkSession, args: Namespace) -> None:
    """Encode each document's text as token ids."""
    ids = bpe.encode(col("text"), args.ranks).alias("ids")
    print_or_save(_read_table(spark, args.documents).select("doc_id", ids), args)


@COMMANDS.add(
    "decode",
    required_option("--tokens", "table of doc_id and ids"),
    OPTIONAL_OUTPUT,
    RANKS,
)
def decode(spark: SparkSession, args: Namespace) -> None:
    """Decode token ids back into text."""
    text = bpe.decode(col("ids"), args.ranks).cast("string").alias("text")
    print_or_save(_read_table(spark, args.tokens).select("doc_id", text), args)


@COMMANDS.add(
    "judge-urls",
    required_option("--pages", "table of page_id and url"),
    option("--labels", "table of url and blocked (default: the bundled examples)"),
    option("--block", "rules written as HOST/PATH", nargs="+", default=[]),
    option("--allow", "rules written as HOST/PATH", nargs="+", default=[]),
    OPTIONAL_OUTPUT,
)
def filter_urls(spark: SparkSession, args: Namespace) -> None:
    """Allow or block each page by its longest matching URL rule, falling back to a classifier."""
    rules = [url_filter.Rule.parse("block", text) for text in args.block]
    rules += [url_filter.Rule.parse("allow", text) for text in args.allow]
    labels_df = (
        _read_table(spark, args.labels)
        if args.labels
        else url_filter.load_seed_labels(spark)
    )
    decisions_df = url_filter.judge(
        _read_table(spark, args.pages), rules, url_filter.train(labels_df)
    )
    print_or_save(decisions_df, args)


@COMMANDS.add(
    "search",
    required_option("--queries", "table of vec_id and embedding to search for"),
    required_option("--embeddings", "table of vec_id and embedding to search in"),
    option("--k", "results for each query", type=int, default=20),
    option(
        "--scale", "components become floor(scale x component)", type=int, default=64
    ),
    OPTIONAL_OUTPUT,
)
def search_embeddings(spark: SparkSession, args: Namespace) -> None:
    """Find each query's top-k embeddings by inner product, excluding the query's own id."""
    queries, candidates = (
        top_k.quantize_embeddings(_read_table(spark, path), args.scale)
        for path in (args.queries, args.embeddings)
    )
    print_or_save(top_k.top_inner_products(queries, candidates, args.k), args)
