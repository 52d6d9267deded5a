"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from uptake.cli import batch, streams, summaries
from uptake.cli.options import Command, parse_key_value
from uptake.session import build_session, configure

COMMANDS = (*batch.COMMANDS, *summaries.COMMANDS, *streams.COMMANDS)


def build_parser(
    program: str, description: str, commands: Sequence[Command]
) -> argparse.ArgumentParser:
    """Build an argument parser with the given subcommands and the Spark session options."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=parse_key_value,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        summary = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        subparser.set_defaults(run=command.run)
        for flag, kwargs in command.options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand in the given Spark session, or in a new one that is stopped afterwards."""
    description = "Adoption and community metrics for software projects."
    run_command(build_parser("uptake", description, COMMANDS).parse_args(argv), spark)


def run_command(args: argparse.Namespace, spark: SparkSession | None = None) -> None:
    """Run the subcommand selected in `args`, which must come from a `build_parser` parser."""
    if spark is not None:
        args.run(configure(spark), args)
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("uptake").setLevel(logging.INFO)
    with build_session(args.master, dict(args.conf)) as session:
        args.run(session, args)
