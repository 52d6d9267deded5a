"""Shared CLI options and helpers for registering subcommands."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from uptake.functions.periods import as_utc, parse_duration
from uptake.operators.messages import DEFAULT_HOST, DecodingConfig
from uptake.sources.inputs import Inputs
from uptake.sources.metric_files import FileChoice

Option = tuple[str, dict[str, Any]]
CommandHandler = Callable[[SparkSession, Namespace], None]


class Command(NamedTuple):
    """A subcommand. The docstring of `run` is its help text."""

    name: str
    options: tuple[Option, ...]
    run: CommandHandler


class Commands(list[Command]):
    """Registry of a module's subcommands."""

    def add(
        self, name: str, *options: Option
    ) -> Callable[[CommandHandler], CommandHandler]:
        """Register the decorated function as a subcommand."""

        def register(handler: CommandHandler) -> CommandHandler:
            self.append(Command(name, options, handler))
            return handler

        return register


def option(flag: str, description: str, **kwargs: Any) -> Option:
    """Define an option; extra keyword arguments are passed to `add_argument`."""
    return flag, {"help": description, **kwargs}


def required_option(flag: str, description: str, **kwargs: Any) -> Option:
    """Define a required option."""
    return option(flag, description, required=True, **kwargs)


def duration_option(flag: str, description: str, default: str) -> Option:
    """Define an option that accepts a duration."""
    return option(
        flag,
        f"{description} (default: {default})",
        type=parse_duration,
        default=default,
    )


def key_value_option(flag: str, description: str) -> Option:
    """Define a repeatable NAME=VALUE option."""
    return option(flag, description, type=parse_key_value, action="append", default=[])


def parse_key_value(text: str) -> tuple[str, str]:
    """Parse NAME=VALUE into a (name, value) tuple."""
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def parse_timestamp(text: str) -> datetime:
    """Parse "now" or an ISO 8601 timestamp, assuming UTC if it has no offset."""
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


DATA = required_option("--data", "folder with the input tables, each as NAME.parquet")
INPUT_OPTIONS = (
    DATA,
    key_value_option("--table", "read one input table from elsewhere, NAME=PATH"),
)
RUN_TIME = option(
    "--run-time", "time of the run (default: now)", type=parse_timestamp, default="now"
)
FEED = required_option("--feed", "folder of the message feed")
STORE = required_option("--store", "folder of the time series store")
QUARANTINE = required_option("--quarantine", "folder for unusable input")
OUTPUT = required_option("--output", "folder for the result")
OPTIONAL_OUTPUT = option(
    "--output", "new folder for the result; without it, some rows are printed"
)
DECODING_OPTIONS = (
    option("--host", "host tag for every point", default=DEFAULT_HOST),
    key_value_option("--tag", "a further tag for every point, NAME=TEXT"),
)


def file_options(defaults: FileChoice = FileChoice()) -> tuple[Option, ...]:
    """Define the options for selecting metric files, using job-specific defaults."""
    min_age_seconds = defaults.settle.total_seconds()
    return (
        option(
            "--pattern",
            "the files to take; ** is any depth",
            nargs="+",
            default=defaults.take,
        ),
        option(
            "--ignore", "the files to leave alone", nargs="+", default=defaults.ignore
        ),
        option(
            "--settle",
            "seconds that a file must have rested",
            type=float,
            default=min_age_seconds,
        ),
        option(
            "--encoding", "the files' character encoding", default=defaults.encoding
        ),
    )


def build_file_selection(args: Namespace) -> FileChoice:
    """Build the file selection from the `file_options` arguments."""
    return FileChoice(
        args.pattern, args.ignore, timedelta(seconds=args.settle), args.encoding
    )


def build_inputs(spark: SparkSession, args: Namespace) -> Inputs:
    """Return the input tables specified by the `INPUT_OPTIONS` arguments."""
    return Inputs(spark, args.data, **dict(args.table))


def build_decoding_config(args: Namespace) -> DecodingConfig:
    """Build the decoding config from the `DECODING_OPTIONS` arguments."""
    return DecodingConfig(args.host, dict(args.tag))


def print_or_save(result: DataFrame, args: Namespace) -> None:
    """Write the result as Parquet if `OPTIONAL_OUTPUT` is set; otherwise print the first rows."""
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
