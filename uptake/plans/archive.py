"""Export, archive, restore and load metrics as text files."""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    size,
    struct,
    url_encode,
    when,
)

from uptake.functions.metric_lines import format_line, get_serialization_error
from uptake.functions.periods import to_utc_date
from uptake.operators.distribution import materialize
from uptake.operators.messages import DecodingConfig, filter_accepted, decode
from uptake.operators.reshape import merge_fields
from uptake.schemas import TAGS, tag_names
from uptake.sources.metric_files import (
    FileChoice,
    read_selected_lines,
    lines_to_points,
    parse_lines,
)
from uptake.sources.point_store import PointStore
from uptake.sources.tables import Table, replace_table

LINES_PER_FILE = 10_000
ARCHIVED_FILES = FileChoice(take=("**/*.out",))
BAD_LINES_SCHEMA = "file_name string, line_number bigint, line string, reason string"

# CSV is the only Spark writer that can produce *.out files. With a separator, quote and escape
# that never occur in a line, it writes a single column verbatim.
VERBATIM_CSV_OPTIONS = {
    "extension": "out",
    "sep": "   ",
    "quote": "\r",
    "escape": "\r",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_lines(
    messages: DataFrame, output_path: str, decoding: DecodingConfig = DecodingConfig()
) -> DataFrame:
    """Write each metric in the feed as a text line, including the topic, which the store omits.

    Returns the lines with the `seq` of their source messages.
    """
    line = format_line([*TAGS, *decoding.tags, "topic"]).alias("line")
    lines = materialize(
        filter_accepted(decode(messages, decoding)).select("seq", line), "lines"
    )
    Table(messages.sparkSession, output_path, file_format="text").replace(
        lines.select("line")
    )
    return lines


def write_archive(
    points: DataFrame,
    archive_path: str,
    quarantine_path: str,
    lines_per_file: int = LINES_PER_FILE,
    arranged: bool = False,
) -> Table:
    """Overwrite an archive with current points, partitioned by measurement and day.

    Each file holds at most `lines_per_file` lines. Points that cannot be serialized overwrite the
    quarantine table, which is returned. Set `arranged` to avoid another shuffle when the points are
    already partitioned by `series.repartition_by_time`.
    """
    tags = tag_names(points)
    partition_cols = ["day"] if arranged else []
    validated = points.withColumn("reason", get_serialization_error(tags))
    quarantine_table = replace_table(
        validated.where("reason IS NOT NULL").drop(*partition_cols), quarantine_path
    )
    lines = merge_fields(
        validated.where("reason IS NULL").drop("reason"), partition_cols
    ).select(
        format_line(tags).alias("line"),
        url_encode("measurement").alias("measurement"),
        to_utc_date("ts").alias("day"),
    )
    archive_table = Table(
        points.sparkSession,
        archive_path,
        partition_by=["measurement", "day"],
        file_format="csv",
        options={**VERBATIM_CSV_OPTIONS, "maxRecordsPerFile": str(lines_per_file)},
    )
    archive_table.replace(lines, arranged=arranged)
    return quarantine_table


def read_archive(
    spark: SparkSession,
    archive_path: str,
    file_filter: FileChoice = ARCHIVED_FILES,
    tags: Sequence[str] = TAGS,
) -> DataFrame:
    """Read and parse the lines in a directory tree, unescaping all names.

    For an archive managed by `write_archive`, only the current version is read.
    """
    archive_table = Table(spark, archive_path)
    versions = [f"write={part.write}" for part in archive_table.parts()]
    current_version, *_ = (
        versions or archive_table.folder.matching("write=rewrite-*") or [""]
    )
    lines = read_selected_lines(
        spark, archive_table.folder / current_version, file_filter
    )
    return parse_lines(lines, tags, unescape_names=True)


def restore_archive(
    spark: SparkSession,
    archive_path: str,
    store_path: str,
    quarantine_path: str,
    file_filter: FileChoice = ARCHIVED_FILES,
    tags: Sequence[str] = TAGS,
) -> DataFrame:
    """Upsert archived points into a store and return them as stored, with `n_writes`.

    Points are deduplicated by keeping the last write, ordered by path and line number. Malformed
    lines and lines with a value that overflows a double are quarantined. All other values are
    restored.
    """
    parsed = read_archive(spark, archive_path, file_filter, tags)
    finite_fields = F.filter("fields", lambda field: F.abs(field["value"]) < inf)
    overflow_reason = when(size(finite_fields) < size("fields"), "out_of_range")
    parsed = quarantine_lines(parsed, quarantine_path, overflow_reason).withColumn(
        "fields", finite_fields
    )
    latest_value = max_by("value", struct("file_name", "line_number")).alias("value")
    points = (
        lines_to_points(parsed, "line_number")
        .groupBy("measurement", *tags, "field", "ts")
        .agg(latest_value, count("*").alias("n_writes"))
    )
    point_store = PointStore(spark, store_path)
    written_parts = point_store.merge(points)
    return (
        point_store.log(written_parts).select(*points.columns)
        if written_parts
        else points
    )


def describe_archive(parsed: DataFrame) -> DataFrame:
    """Summarise an archive by measurement and day, for reconciliation against the store."""
    line_sum = aggregate("fields.value", lit(0.0), lambda acc, value: acc + value)
    return parsed.groupBy("measurement", to_utc_date("ts").alias("day")).agg(
        count("*").alias("n_lines"),
        F.sum(size("fields")).alias("n_values"),
        F.sum(line_sum).alias("value_sum"),
        count_distinct("file_name").alias("n_files"),
    )


def load_files(
    spark: SparkSession,
    input_dir: str,
    quarantine_path: str,
    file_filter: FileChoice = FileChoice(),
) -> DataFrame:
    """Load points from the selected files in a directory, tagging each with its `file_name`.

    Malformed lines are quarantined; valid lines in the same file are still loaded.
    """
    parsed = parse_lines(read_selected_lines(spark, input_dir, file_filter))
    return lines_to_points(quarantine_lines(parsed, quarantine_path))


def quarantine_lines(
    parsed: DataFrame, quarantine_path: str, extra_reason: Column | None = None
) -> DataFrame:
    """Quarantine lines that are malformed or have a non-null `extra_reason`.

    Returns all lines, materialized so that they are parsed only once.
    """
    validated = parsed.withColumn(
        "reason", when(col("is_bad"), "bad_line").otherwise(extra_reason)
    )
    validated = validated.withColumn(
        "line", when(col("reason").isNotNull(), col("line"))
    )
    validated = materialize(validated, "parsed")
    quarantine_table = Table(parsed.sparkSession, quarantine_path, BAD_LINES_SCHEMA)
    columns = quarantine_table.schema.names
    quarantine_table.append_new(
        validated.where("reason IS NOT NULL").select(*columns), columns
    )
    return validated.drop("reason")
