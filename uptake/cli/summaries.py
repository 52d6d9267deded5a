"""CLI subcommands that aggregate stored points by series, field and period."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from uptake.cli import options
from uptake.cli.options import duration_option, option, print_or_save, required_option
from uptake.operators import aggregates, rates, repeats, runs, series, sketches
from uptake.schemas import field_key
from uptake.sources.point_store import PointStore

COMMANDS = options.Commands()

SOURCE_OPTIONS = (
    options.STORE,
    option("--fields", "the fields to take (default: all)", nargs="+"),
    option("--days", "the days to read, as YYYY-MM-DD (default: all)", nargs="+"),
    options.OPTIONAL_OUTPUT,
)
PERIOD_OPTIONS = (
    *SOURCE_OPTIONS,
    duration_option("--period", "length of a period", "1d"),
)


def _read_point_log(spark: SparkSession, args: Namespace) -> DataFrame:
    point_log = PointStore(spark, args.store).points(args.days)
    return series.filter_fields(point_log, *args.fields) if args.fields else point_log


def _read_current_points(spark: SparkSession, args: Namespace) -> DataFrame:
    return series.current_points(_read_point_log(spark, args))


@COMMANDS.add("stats", *PERIOD_OPTIONS)
def stats(spark: SparkSession, args: Namespace) -> None:
    """Compute count, min, max, mean, sum and dispersion statistics."""
    print_or_save(
        aggregates.basic_stats(_read_current_points(spark, args), args.period), args
    )


@COMMANDS.add("value-counts", *PERIOD_OPTIONS)
def value_counts(spark: SparkSession, args: Namespace) -> None:
    """Count how often each value occurs."""
    print_or_save(
        aggregates.value_counts(_read_current_points(spark, args), args.period), args
    )


@COMMANDS.add(
    "histogram",
    *PERIOD_OPTIONS,
    required_option("--borders", "the buckets' right borders", nargs="+", type=float),
)
def histogram(spark: SparkSession, args: Namespace) -> None:
    """Count values by bucket."""
    print_or_save(
        aggregates.histogram(
            _read_current_points(spark, args), args.period, args.borders
        ),
        args,
    )


@COMMANDS.add(
    "quantiles",
    *PERIOD_OPTIONS,
    option(
        "--percents",
        "from 0 to 100",
        nargs="+",
        type=float,
        default=aggregates.QUARTILES,
    ),
    option("--approximate", "use sketches, which need no sort", action="store_true"),
)
def quantiles(spark: SparkSession, args: Namespace) -> None:
    """Compute exact or approximate quantiles."""
    points = _read_current_points(spark, args)
    if args.approximate:
        result = sketches.approx_quantiles(
            points, args.period, field_key(points), args.percents
        )
    else:
        result = aggregates.quantiles(points, args.period, args.percents)
    print_or_save(result, args)


@COMMANDS.add(
    "top",
    *PERIOD_OPTIONS,
    option("--places", "groups to keep in each period", type=int, default=10),
    option(
        "--by", "how to score a group", choices=aggregates.AGGREGATIONS, default="mean"
    ),
    option("--group-by", "names or globs of a group's tags (default: all)", nargs="*"),
    option(
        "--directions",
        "ends to keep",
        nargs="+",
        choices=["top", "bottom"],
        default=["top"],
    ),
)
def top(spark: SparkSession, args: Namespace) -> None:
    """Select the points in the top-k or bottom-k groups of series."""
    top_k_points = aggregates.top_k(
        _read_current_points(spark, args),
        args.period,
        args.places,
        args.by,
        args.group_by,
        args.directions,
    )
    print_or_save(top_k_points, args)


@COMMANDS.add(
    "rates",
    *PERIOD_OPTIONS,
    option("--per", "a field to measure against instead of time"),
)
def rates_of_change(spark: SparkSession, args: Namespace) -> None:
    """Compute each field's rate of change per second, or per unit of another field."""
    point_log = _read_point_log(spark, args)
    if args.per:
        result = rates.derivative_by_field(point_log, args.period, args.per)
    else:
        result = rates.derivative(point_log, args.period)
    print_or_save(result, args)


@COMMANDS.add(
    "runs", *SOURCE_OPTIONS, duration_option("--timeout", "pause that ends a run", "5m")
)
def final_values(spark: SparkSession, args: Namespace) -> None:
    """Select each field's last value per session, where an inactivity timeout ends a session."""
    print_or_save(runs.final_values(_read_point_log(spark, args), args.timeout), args)


@COMMANDS.add(
    "thin", *SOURCE_OPTIONS, duration_option("--interval", "longest suppression", "10m")
)
def drop_unchanged_points(spark: SparkSession, args: Namespace) -> None:
    """Filter out points whose value is unchanged within the suppression interval."""
    print_or_save(
        repeats.suppress_repeats(_read_current_points(spark, args), args.interval), args
    )
