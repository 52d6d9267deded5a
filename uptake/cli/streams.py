"""CLI subcommands that stream from a directory until stopped or all available data is processed."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from uptake import schemas
from uptake.cli import options
from uptake.cli.options import (
    DECODING_OPTIONS,
    FEED,
    OUTPUT,
    QUARANTINE,
    build_decoding_config,
    duration_option,
    option,
    required_option,
)
from uptake.operators import messages, series
from uptake.streaming import aggregates, folders, ingest, sequences
from uptake.streaming.runner import MAX_FILES_PER_BATCH, Job, read_parquet_stream

COMMANDS = options.Commands()

TRIGGER_OPTIONS = (
    required_option("--checkpoint", "folder in which progress is saved"),
    option(
        "--drain",
        "stop once everything that has arrived is stored",
        action="store_true",
    ),
    duration_option("--flush", "time between batches", "10s"),
)
STREAM_OPTIONS = (
    *TRIGGER_OPTIONS,
    option(
        "--max-files", "most files in a batch", type=int, default=MAX_FILES_PER_BATCH
    ),
)
STREAMING_TABLE_OPTIONS = (FEED, OUTPUT, *STREAM_OPTIONS, *DECODING_OPTIONS)
PERIOD = duration_option("--period", "length of a period", "30s")


def _run_stream(job: Job, args: Namespace) -> None:
    if args.drain:
        job.drain(args.checkpoint)
    else:
        job.start(args.checkpoint, args.flush).awaitTermination()


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet_stream(spark, args.feed, schemas.MESSAGES, args.max_files)


def _read_point_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    decoding_config = build_decoding_config(args)
    return messages.to_points(
        messages.decode(_read_feed_stream(spark, args), decoding_config),
        decoding_config,
    )


@COMMANDS.add(
    "stream-ingest", FEED, options.STORE, QUARANTINE, *STREAM_OPTIONS, *DECODING_OPTIONS
)
def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest feed messages into the store as they arrive."""
    _run_stream(
        ingest.ingest(
            _read_feed_stream(spark, args),
            args.store,
            args.quarantine,
            build_decoding_config(args),
        ),
        args,
    )


@COMMANDS.add(
    "stream-publish",
    required_option("--snapshots", "folder in which Parquet files of snapshots appear"),
    *options.INPUT_OPTIONS,
    FEED,
    QUARANTINE,
    *STREAM_OPTIONS,
)
def stream_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish counters from snapshots as they arrive."""
    snapshots = read_parquet_stream(
        spark, args.snapshots, schemas.SNAPSHOTS, args.max_files
    )
    targets = options.build_inputs(spark, args).targets
    _run_stream(
        ingest.publish_snapshots(snapshots, targets, args.feed, args.quarantine), args
    )


@COMMANDS.add(
    "watch-folder",
    option("folder", "folder in which metric text files appear"),
    required_option("--finished", "folder for the files that were stored"),
    required_option("--errors", "folder for the files that have a bad line"),
    *options.file_options(),
    OUTPUT,
    *TRIGGER_OPTIONS,
    option(
        "--max-files",
        "most files in a batch, which otherwise ends at 256 MiB",
        type=int,
    ),
)
def watch_folder(spark: SparkSession, args: Namespace) -> None:
    """Ingest incoming metric text files, then move them to the finished or errors directory."""
    directories = args.folder, args.finished, args.errors, args.output
    _run_stream(
        folders.watch_folder(
            spark, *directories, options.build_file_selection(args), args.max_files
        ),
        args,
    )


@COMMANDS.add("stream-record", FEED, OUTPUT, *STREAM_OPTIONS)
def stream_record(spark: SparkSession, args: Namespace) -> None:
    """Archive every feed message to a table."""
    _run_stream(
        ingest.archive_messages(_read_feed_stream(spark, args), args.output), args
    )


@COMMANDS.add("stream-distinct", FEED, OUTPUT, *STREAM_OPTIONS)
def stream_deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate messages and publish them to another feed."""
    _run_stream(
        ingest.drop_redeliveries(_read_feed_stream(spark, args), args.output), args
    )


@COMMANDS.add("stream-latest", *STREAMING_TABLE_OPTIONS)
def stream_latest(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest value of each field."""
    _run_stream(
        aggregates.latest_values(_read_point_stream(spark, args), args.output), args
    )


@COMMANDS.add("stream-stats", *STREAMING_TABLE_OPTIONS, PERIOD)
def stream_stats(spark: SparkSession, args: Namespace) -> None:
    """Maintain count, min, max, mean, sum and dispersion statistics per period."""
    points = aggregates.distinct_points(
        _read_feed_stream(spark, args), build_decoding_config(args)
    )
    _run_stream(aggregates.basic_stats(points, args.period, args.output), args)


@COMMANDS.add(
    "stream-histogram",
    *STREAMING_TABLE_OPTIONS,
    required_option("--fields", "the fields to count", nargs="+"),
    required_option("--borders", "the buckets' right borders", nargs="+", type=float),
)
def stream_histogram(spark: SparkSession, args: Namespace) -> None:
    """Maintain a histogram of values for each series."""
    points = series.filter_fields(_read_point_stream(spark, args), *args.fields)
    _run_stream(aggregates.histogram(points, args.borders, args.output), args)


@COMMANDS.add(
    "stream-top",
    *STREAMING_TABLE_OPTIONS,
    required_option("--field", "the field to rank by"),
    option("--places", "places on the leaderboard", type=int, default=10),
)
def stream_top(spark: SparkSession, args: Namespace) -> None:
    """Maintain the top-k series for each day."""
    feed = _read_feed_stream(spark, args)
    points = aggregates.distinct_points(feed, build_decoding_config(args), args.field)
    _run_stream(aggregates.top_k(points, args.places, args.output), args)


@COMMANDS.add("stream-rates", *STREAMING_TABLE_OPTIONS, PERIOD)
def stream_rates(spark: SparkSession, args: Namespace) -> None:
    """Maintain each field's per-second rate of change for every period."""
    _run_stream(
        sequences.derivative(_read_point_stream(spark, args), args.period, args.output),
        args,
    )


@COMMANDS.add(
    "stream-runs",
    *STREAMING_TABLE_OPTIONS,
    duration_option("--timeout", "pause that ends a run", "5m"),
)
def stream_final_values(spark: SparkSession, args: Namespace) -> None:
    """Write each field's last value whenever its session times out."""
    _run_stream(
        sequences.final_values(
            _read_point_stream(spark, args), args.output, args.timeout
        ),
        args,
    )


@COMMANDS.add(
    "stream-thin",
    *STREAMING_TABLE_OPTIONS,
    duration_option("--interval", "longest suppression", "10m"),
)
def stream_changed_points(spark: SparkSession, args: Namespace) -> None:
    """Write the feed's points, dropping unchanged values within the suppression interval."""
    _run_stream(
        sequences.suppress_repeats(
            _read_point_stream(spark, args), args.output, args.interval
        ),
        args,
    )
