"""CLI subcommands for batch jobs."""

from argparse import Namespace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from uptake.cli import options
from uptake.cli.options import (
    DECODING_OPTIONS,
    FEED,
    INPUT_OPTIONS,
    OUTPUT,
    OPTIONAL_OUTPUT,
    QUARANTINE,
    RUN_TIME,
    STORE,
    build_decoding_config,
    build_inputs,
    option,
    print_or_save,
    required_option,
)
from uptake.functions.periods import parse_duration
from uptake.models.forecast import RECENT_STEPS
from uptake.operators import series
from uptake.operators.aggregates import Buckets
from uptake.operators.targets import with_default_endpoints
from uptake.plans import (
    archive,
    collect,
    dashboards,
    history,
    ingest,
    maintenance,
    polling,
    refresh,
    retention,
    training,
)
from uptake.queries.catalog import all_queries
from uptake.schemas import TAGS
from uptake.sources.feed import Feed
from uptake.sources.http import HttpTransport, ReplayTransport, Transport
from uptake.sources.inputs import Inputs
from uptake.sources.keyed_tables import open_table
from uptake.sources.point_store import PointStore

COMMANDS = options.Commands()

SINCE = option(
    "--since",
    "leave out snapshots fetched before this time",
    type=options.parse_timestamp,
)
MODEL = required_option("--model", "folder for the fitted model and its error")
TRANSPORT_OPTIONS = (
    option(
        "--tasks",
        "tasks that make requests at once",
        type=int,
        default=HttpTransport.tasks,
    ),
    option("--offline", "answer from the recorded snapshots", action="store_true"),
)


def _build_transport(inputs: Inputs, args: Namespace) -> Transport:
    return (
        ReplayTransport(inputs.snapshots) if args.offline else HttpTransport(args.tasks)
    )


def _get_custom_endpoints(inputs: Inputs) -> DataFrame | None:
    return inputs.endpoints if inputs.has("endpoints") else None


def _parse_buckets(text: str) -> Buckets:
    """Parse a histogram bucket spec of the form MEASUREMENT[:FIELD,...]=BOUNDARY,..."""
    selector, boundaries = options.parse_key_value(text)
    measurement, _, fields = selector.partition(":")
    return Buckets(
        measurement,
        list(map(float, boundaries.split(","))),
        fields and fields.split(","),
    )


@COMMANDS.add(
    "query",
    option(
        "name", "one of: %(choices)s", choices=sorted(all_queries()), metavar="NAME"
    ),
    options.DATA,
    OPTIONAL_OUTPUT,
)
def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    print_or_save(all_queries()[args.name](spark, args.data), args)


@COMMANDS.add(
    "fetch",
    *INPUT_OPTIONS,
    OUTPUT,
    RUN_TIME,
    option(
        "--expire-days", "skip targets with a good copy of at most this age", type=float
    ),
    *TRANSPORT_OPTIONS,
)
def fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch every target and save the responses as snapshots."""
    inputs = build_inputs(spark, args)
    endpoints = with_default_endpoints(spark, _get_custom_endpoints(inputs))
    transport = _build_transport(inputs, args)
    refresh.fetch_snapshots(
        inputs.targets,
        endpoints,
        transport,
        args.output,
        args.run_time,
        args.expire_days,
    )


@COMMANDS.add(
    "poll",
    *INPUT_OPTIONS,
    FEED,
    required_option("--snapshots", "folder in which the answers are kept"),
    QUARANTINE,
    RUN_TIME,
    *TRANSPORT_OPTIONS,
    OPTIONAL_OUTPUT,
)
def poll(spark: SparkSession, args: Namespace) -> None:
    """Poll every target, publish its counters, and report its status."""
    inputs = build_inputs(spark, args)
    report = polling.poll(
        inputs.targets,
        inputs.countme,
        _build_transport(inputs, args),
        args.run_time,
        args.feed,
        args.snapshots,
        args.quarantine,
        _get_custom_endpoints(inputs),
    )
    print_or_save(report, args)


@COMMANDS.add(
    "import-hits",
    option(
        "databases",
        "SQLite files, folders of them, or HTTP addresses (default: the public one)",
        nargs="*",
        default=[refresh.COUNTME_ADDRESS],
    ),
    OUTPUT,
    option("--expire-days", "keep a copy of at most this age", type=float, default=1),
)
def import_hits(spark: SparkSession, args: Namespace) -> None:
    """Import weekly hits from SQLite databases if the cached copy is missing, empty or stale."""
    refresh.import_countme(spark, args.databases, args.output, args.expire_days)


@COMMANDS.add(
    "collect",
    *INPUT_OPTIONS,
    FEED,
    QUARANTINE,
    RUN_TIME,
    SINCE,
    option(
        "--sources",
        "collectors to run (default: all)",
        nargs="+",
        choices=collect.ALL_SOURCES,
    ),
    option("--strict", "fail if any snapshot is unusable", action="store_true"),
)
def run_collectors(spark: SparkSession, args: Namespace) -> None:
    """Extract counters from snapshots and weekly hits, and publish them to the feed."""
    inputs = build_inputs(spark, args)
    sources = args.sources or collect.ALL_SOURCES
    collect.collect(
        inputs,
        args.run_time,
        args.feed,
        args.quarantine,
        sources,
        args.strict,
        args.since,
    )


@COMMANDS.add(
    "collect-to-store",
    *INPUT_OPTIONS,
    FEED,
    STORE,
    QUARANTINE,
    RUN_TIME,
    SINCE,
    *DECODING_OPTIONS,
)
def collect_to_store(spark: SparkSession, args: Namespace) -> None:
    """Collect, publish and ingest in one run."""
    inputs = build_inputs(spark, args)
    decoding_config = build_decoding_config(args)
    collect.collect_to_store(
        inputs,
        args.run_time,
        args.feed,
        args.store,
        args.quarantine,
        decoding_config,
        args.since,
    )


@COMMANDS.add("ingest", FEED, STORE, QUARANTINE, *DECODING_OPTIONS)
def ingest_feed(spark: SparkSession, args: Namespace) -> None:
    """Ingest all points from a feed into the store."""
    ingest.ingest(
        Feed(spark, args.feed).read(),
        args.store,
        args.quarantine,
        build_decoding_config(args),
    )


@COMMANDS.add(
    "merge",
    FEED,
    STORE,
    QUARANTINE,
    *DECODING_OPTIONS,
    option("--rollup", "a daily rollup to refresh"),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a backlog of messages from another feed into the store."""
    backlog = Feed(spark, args.feed).read()
    written_parts = ingest.merge_backlog(
        backlog, args.store, args.quarantine, build_decoding_config(args)
    )
    if args.rollup:
        store = PointStore(spark, args.store)
        point_log = store.points({part.partition for part in written_parts})
        maintenance.refresh_daily_rollup(
            point_log, store.log(written_parts), args.rollup
        )


@COMMANDS.add(
    "merge-collectors",
    option("folder", "folder into which other collectors drop metric files"),
    *options.file_options(history.STABLE_FILES),
    FEED,
    STORE,
    OUTPUT,
    QUARANTINE,
    RUN_TIME,
    *DECODING_OPTIONS,
)
def merge_collectors(spark: SparkSession, args: Namespace) -> None:
    """Merge the store, the feed and other collectors' files into one history across hosts."""
    history.merge_collectors(
        args.store,
        Feed(spark, args.feed).read(),
        args.folder,
        args.run_time,
        args.output,
        args.quarantine,
        options.build_file_selection(args),
        build_decoding_config(args),
    )


@COMMANDS.add(
    "condense",
    FEED,
    OUTPUT,
    QUARANTINE,
    options.duration_option("--period", "length of a period", "1d"),
    required_option(
        "--buckets",
        "MEASUREMENT[:FIELD,...]=BORDER,...",
        nargs="+",
        type=_parse_buckets,
    ),
    required_option(
        "--rank-by", "the fields by whose mean a group can lead", nargs="+"
    ),
    option(
        "--places", "leading groups for each field and period", type=int, default=10
    ),
    option("--group-by", "names or globs of a group's tags", nargs="+", default=["*"]),
    *DECODING_OPTIONS,
)
def aggregate_feed_histograms(spark: SparkSession, args: Namespace) -> None:
    """Write running histogram bucket counts for the feed's top-k tag groups."""
    history.build_feed_histograms(
        Feed(spark, args.feed).read(),
        args.period,
        args.output,
        args.quarantine,
        args.buckets,
        args.rank_by,
        args.places,
        args.group_by,
        build_decoding_config(args),
    )


@COMMANDS.add("replay-quarantine", QUARANTINE, STORE, *DECODING_OPTIONS)
def replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Ingest quarantined messages that can now be decoded."""
    ingest.replay_quarantine(
        spark, args.quarantine, args.store, build_decoding_config(args)
    )


@COMMANDS.add("load", *INPUT_OPTIONS, STORE)
def load(spark: SparkSession, args: Namespace) -> None:
    """Compact an existing point log and overwrite the store with it."""
    maintenance.write_compacted(build_inputs(spark, args).points, args.store)


@COMMANDS.add(
    "read",
    STORE,
    required_option("--measurement", "such as usage or social"),
    required_option("--field", "such as pulls or stars"),
    required_option("--start", "first time to include", type=options.parse_timestamp),
    option(
        "--stop",
        "first time to leave out (default: now)",
        type=options.parse_timestamp,
        default="now",
    ),
    options.key_value_option("--where", "a tag that series must have, NAME=TEXT"),
    option("--step", "downsample to steps such as 1m, 6h or 1w", type=parse_duration),
    OPTIONAL_OUTPUT,
)
def read(spark: SparkSession, args: Namespace) -> None:
    """Read one field of the matching series over a time range."""
    predicate = series.series_filter(
        args.measurement, args.field, args.start, args.stop, dict(args.where)
    )
    point_log = PointStore(spark, args.store).covering(args.start, args.stop)
    points = series.current_points(point_log.where(predicate))
    print_or_save(
        series.downsample(points, args.step) if args.step else points.drop("seq"), args
    )


@COMMANDS.add("show", option("table", "folder of a stored table"), OPTIONAL_OUTPUT)
def show(spark: SparkSession, args: Namespace) -> None:
    """Read any stored table, such as a quarantine, rollup or streaming output table."""
    print_or_save(open_table(spark, args.table).read(), args)


@COMMANDS.add(
    "sql", option("statement", "a query in Spark SQL"), STORE, OPTIONAL_OUTPUT
)
def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Query the store's current points through the temporary view `points`."""
    store = PointStore(spark, args.store)
    series.current_points(store.log(store.parts())).createOrReplaceTempView("points")
    print_or_save(spark.sql(args.statement), args)


@COMMANDS.add(
    "dashboards",
    STORE,
    OUTPUT,
    RUN_TIME,
    option(
        "--definitions",
        "folder of dashboard files (default: the bundled ones)",
        type=Path,
    ),
)
def refresh_dashboards(spark: SparkSession, args: Namespace) -> None:
    """Refresh the table that backs all dashboard panels."""
    panels = dashboards.load_panels(args.definitions or dashboards.BUNDLED_DASHBOARDS)
    start = min(
        (args.run_time - panel.range for panel in panels), default=args.run_time
    )
    point_log = PointStore(spark, args.store).covering(start, args.run_time)
    dashboards.refresh_dashboards(point_log, panels, args.run_time, args.output)


@COMMANDS.add(
    "compact", STORE, option("--days", "days to rewrite, as YYYY-MM-DD", nargs="+")
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the store's daily partitions, deduplicating to one row per point."""
    PointStore(spark, args.store).compact(args.days)


@COMMANDS.add(
    "expire",
    STORE,
    QUARANTINE,
    required_option("--summaries", "folder of the hourly and daily summaries"),
    required_option(
        "--hourly-from", "earlier days are summarised by day", type=date.fromisoformat
    ),
    required_option(
        "--raw-from", "earlier days lose their raw points", type=date.fromisoformat
    ),
)
def apply_retention(spark: SparkSession, args: Namespace) -> None:
    """Replace expired raw points with hourly and daily rollups."""
    tiered_store = retention.TieredStore(spark, args.store, args.summaries)
    tiered_store.roll_up(args.hourly_from, args.raw_from, args.quarantine)


@COMMANDS.add("tidy", option("table", "folder of a stored table"))
def compact_table(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files and print its obsolete directories."""
    for path in maintenance.tidy(spark, args.table):
        print(path)


@COMMANDS.add("rollup", STORE, OUTPUT)
def rollup(spark: SparkSession, args: Namespace) -> None:
    """Build a daily rollup of the entire store."""
    maintenance.build_daily_rollup(PointStore(spark, args.store).points(), args.output)


@COMMANDS.add("backfill-usage", *INPUT_OPTIONS, OUTPUT)
def backfill_usage(spark: SparkSession, args: Namespace) -> None:
    """Backfill all weekly hits for each tracked system."""
    inputs = build_inputs(spark, args)
    maintenance.backfill_usage(inputs.countme, inputs.targets, args.output)


@COMMANDS.add(
    "archive",
    STORE,
    OUTPUT,
    QUARANTINE,
    option(
        "--lines-per-file",
        "most lines in a file",
        type=int,
        default=archive.LINES_PER_FILE,
    ),
)
def write_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the store as metric text files."""
    point_log = series.repartition_by_time(PointStore(spark, args.store).points())
    points = series.current_points(point_log, within=["day"])
    archive.write_archive(
        points, args.output, args.quarantine, args.lines_per_file, arranged=True
    )


@COMMANDS.add(
    "restore",
    option("archive", "folder tree of metric text files"),
    *options.file_options(archive.ARCHIVED_FILES),
    STORE,
    QUARANTINE,
    option("--tags", "the tags of the archived store", nargs="+", default=TAGS),
)
def restore(spark: SparkSession, args: Namespace) -> None:
    """Merge an archive back into a store."""
    file_selection = options.build_file_selection(args)
    archive.restore_archive(
        spark, args.archive, args.store, args.quarantine, file_selection, args.tags
    )


@COMMANDS.add("export-lines", FEED, OUTPUT, *DECODING_OPTIONS)
def export_lines(spark: SparkSession, args: Namespace) -> None:
    """Export every metric in the feed as line protocol."""
    archive.export_lines(
        Feed(spark, args.feed).read(), args.output, build_decoding_config(args)
    )


@COMMANDS.add(
    "load-files",
    option("folder", "folder of metric text files"),
    *options.file_options(),
    QUARANTINE,
    OPTIONAL_OUTPUT,
)
def load_files(spark: SparkSession, args: Namespace) -> None:
    """Load points from metric text files."""
    points = archive.load_files(
        spark, args.folder, args.quarantine, options.build_file_selection(args)
    )
    print_or_save(points, args)


@COMMANDS.add(
    "forecast",
    STORE,
    MODEL,
    required_option("--first-day", "first day to forecast", type=date.fromisoformat),
    option("--days", "days to forecast", type=int, default=7),
    option("--field", "the running total to forecast", default="pulls"),
    option(
        "--recent-steps",
        "daily steps that set the pace",
        type=int,
        default=RECENT_STEPS,
    ),
    OPTIONAL_OUTPUT,
)
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast a running total from its history."""
    point_log = series.filter_fields(PointStore(spark, args.store).points(), args.field)
    forecast_args = args.first_day, args.model, args.days, args.recent_steps
    print_or_save(training.backtest_forecast(point_log, *forecast_args), args)


@COMMANDS.add(
    "estimate-activity",
    STORE,
    MODEL,
    required_option(
        "--test-from",
        "later polls are scored, not learnt from",
        type=options.parse_timestamp,
    ),
    option("--platform", "the platform whose communities to take", default="reddit"),
    OPTIONAL_OUTPUT,
)
def estimate_activity(spark: SparkSession, args: Namespace) -> None:
    """Estimate the number of active users per community."""
    point_log = PointStore(spark, args.store).points()
    community_points = point_log.where(point_log.platform == args.platform)
    print_or_save(
        training.estimate_active_users(community_points, args.test_from, args.model),
        args,
    )


@COMMANDS.add(
    "cluster-curves",
    *INPUT_OPTIONS,
    MODEL,
    option("--clusters", "number of groups", type=int, default=4),
    OPTIONAL_OUTPUT,
)
def cluster_curves(spark: SparkSession, args: Namespace) -> None:
    """Cluster systems by the shape of their weekly usage curves."""
    countme = build_inputs(spark, args).countme
    print_or_save(
        training.cluster_usage_curves(countme, args.model, args.clusters), args
    )
