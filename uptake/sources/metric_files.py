"""List, read and parse metric text files, which contain one metric per line.

Spark's file readers skip names starting with a dot or underscore, reject colons, and never reprocess
a name they have seen. External programs name these files, so they are listed and read through Arrow.
"""

import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from uptake.functions import metric_lines
from uptake.functions.periods import as_utc
from uptake.operators.distribution import evaluate_once, materialize, shuffle_partitions
from uptake.schemas import SERIES_COLUMNS, TAGS
from uptake.sources.filesystem import Folder, open_in_task

FILES = "file_name string, size bigint, modified_ns bigint"
FILE_POINTS = (
    f"file_name string, {SERIES_COLUMNS}, field string, value double, ts timestamp"
)
ROWS_PER_BATCH = 10_000

# Regex equivalent of each glob wildcard.
WILDCARDS = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}


@dataclass(frozen=True)
class FileChoice:
    """Options for selecting files by relative path and reading them.

    In a glob, * matches any characters within a path segment, ? matches one of them, and ** matches
    any depth. A file is settled once it has been unmodified for the `settle` duration.
    """

    take: Sequence[str] = ("*.out",)
    ignore: Sequence[str] = ()
    settle: timedelta = timedelta(0)
    encoding: str = "utf-8"

    def fits(self, file_name: str) -> bool:
        """Return whether a name matches a `take` pattern and no `ignore` pattern."""
        return _matches(file_name, self.take) and not _matches(file_name, self.ignore)

    def is_settled(self, modified_ns: int, now: datetime | None = None) -> bool:
        """Return whether a file has been unmodified for `settle` as of `now` or the current time."""
        if now is None and not self.settle:
            return True
        since_epoch = as_utc(now or datetime.now(UTC)) - datetime.fromtimestamp(0, UTC)
        return (
            modified_ns
            <= (since_epoch - self.settle) // timedelta(microseconds=1) * 1000
        )

    def reaches(self, depth: int) -> bool:
        """Return whether a `take` pattern could match a file `depth` subdirectories deep."""
        return any(
            "**" in pattern or pattern.count("/") >= depth for pattern in self.take
        )


def list_files(
    spark: SparkSession,
    folder: str,
    choice: FileChoice = FileChoice(),
    now: datetime | None = None,
) -> DataFrame:
    """List files as deep as `choice` can match, as FILES columns plus `fits` and `is_settled`.

    The subdirectories at each depth are listed in parallel on the executors.
    """
    root = Folder(spark, folder).qualified

    def list_children(parents: Iterable[str]) -> Iterator[tuple]:
        for parent in parents:
            for name, entry in list_entries(root, parent):
                is_settled = entry.is_file and choice.is_settled(entry.mtime_ns, now)
                yield name, entry.size, entry.mtime_ns, choice.fits(
                    name
                ), is_settled, entry.is_file

    schema = f"{FILES}, fits boolean, is_settled boolean, is_file boolean"
    dirs_df = spark.range(1, numPartitions=1).select(lit("").alias("file_name"))
    listings = []
    while True:
        listings.append(
            materialize(_map_file_names(dirs_df, list_children, schema), "listing")
        )
        dirs_df = listings[-1].where("NOT is_file")
        if not choice.reaches(len(listings)) or dirs_df.isEmpty():
            return reduce(DataFrame.union, listings).where("is_file").drop("is_file")
        dirs_df = dirs_df.repartition(shuffle_partitions(dirs_df), "file_name")


def list_entries(
    root: str, folder: str = "", deep: bool = False
) -> Iterator[tuple[str, FileInfo]]:
    """Yield the files and directories in `folder`, with paths relative to the qualified `root`."""
    fs, root_path = open_in_task(root)
    selector = FileSelector(f"{root_path}/{folder}".rstrip("/"), recursive=deep)
    for entry in fs.get_file_info(selector):
        if entry.type in (FileType.File, FileType.Directory):
            yield entry.path[len(root_path) + 1 :], entry


def read_lines(files: DataFrame, folder: str, encoding: str = "utf-8") -> DataFrame:
    """Read the listed files into rows of `file_name`, `line_number` and `line`.

    Files are distributed across tasks and read incrementally. Undecodable bytes become replacement
    characters.
    """
    root = Folder(files.sparkSession, folder).qualified

    def iter_lines(names: Iterable[str]) -> Iterator[tuple[str, int, str]]:
        fs, root_path = open_in_task(root)
        for name in names:
            stream = fs.open_input_stream(f"{root_path}/{name}", compression=None)
            with io.TextIOWrapper(
                stream, encoding, errors="replace", newline="\n"
            ) as reader:
                for line_number, line in enumerate(reader, 1):
                    yield name, line_number, line.removesuffix("\n").removesuffix("\r")

    repartitioned_df = files.repartition(shuffle_partitions(files), "file_name")
    return _map_file_names(
        repartitioned_df,
        iter_lines,
        "file_name string, line_number bigint, line string",
    )


def read_selected_lines(
    spark: SparkSession,
    folder: str,
    choice: FileChoice = FileChoice(),
    now: datetime | None = None,
) -> DataFrame:
    """Read the lines of the settled files that match `choice`."""
    files = list_files(spark, folder, choice, now).where("fits AND is_settled")
    return read_lines(files, folder, choice.encoding)


def parse_lines(
    lines_df: DataFrame, tags: Sequence[str] = TAGS, unescape_names: bool = False
) -> DataFrame:
    """Parse each `line` into measurement, `tags`, `fields` and `ts`; flag failures with `is_bad`.

    Blank lines and comments are valid but have no fields. Tags are always unescaped; measurement
    and field names are unescaped only if `unescape_names` is set.
    """
    line, tokens = col("line"), col("pieces")
    is_skipped = metric_lines.is_blank_or_comment(line)
    is_metric = ~is_skipped & metric_lines.is_well_formed(tokens)
    fields = when(
        is_metric, metric_lines.extract_numeric_fields(tokens, unescape_names)
    )
    parsed_df = evaluate_once(
        evaluate_once(lines_df, pieces=metric_lines.split_line(line)), fields=fields
    )
    valid_tokens = when(col("fields").isNotNull(), tokens)
    return parsed_df.select(
        *lines_df.columns,
        (col("fields").isNull() & ~is_skipped).alias("is_bad"),
        metric_lines.extract_measurement(valid_tokens, unescape_names).alias(
            "measurement"
        ),
        *(metric_lines.extract_tag(valid_tokens, tag).alias(tag) for tag in tags),
        "fields",
        metric_lines.extract_timestamp(valid_tokens).alias("ts"),
    )


def lines_to_points(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode parsed metric lines into one point per numeric field."""
    passthrough_cols = parsed_df.drop(
        "line", "line_number", "is_bad", "fields", "ts"
    ).columns
    return parsed_df.select(*passthrough_cols, inline("fields"), "ts", *extra_cols)


def filter_valid_files(parsed_df: DataFrame) -> DataFrame:
    """Keep only the parsed lines from files with no malformed lines."""
    invalid_files_df = parsed_df.where("is_bad").select("file_name").distinct()
    return parsed_df.join(invalid_files_df, "file_name", "left_anti")


def move_files(moves: DataFrame, folder: str) -> None:
    """Move the files in `moves` (FILES rows) from `folder` to their qualified `destination`.

    Missing or changed files are skipped as already moved by an earlier attempt. A name that already
    exists in the destination directory gets a unique suffix, so nothing is overwritten.
    """
    root = Folder(moves.sparkSession, folder).qualified

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, src_dir = open_in_task(root)
        for batch in batches:
            dst_dirs = {
                uri: open_in_task(uri)[1] for uri in set(batch["destination"].tolist())
            }
            for row in batch.to_pylist():
                src_info = fs.get_file_info(f"{src_dir}/{row['file_name']}")
                dst_path = f"{dst_dirs[row['destination']]}/{row['file_name']}"
                if (src_info.size, src_info.mtime_ns) != (
                    row["size"],
                    row["modified_ns"],
                ):
                    continue
                if fs.get_file_info(dst_path).type != FileType.NotFound:
                    dst_path = f"{dst_path}.{uuid.uuid4().hex}"
                fs.create_dir(dst_path.rpartition("/")[0])
                fs.move(src_info.path, dst_path)
            yield batch

    moves.mapInArrow(move_partition, moves.schema).write.format("noop").mode(
        "append"
    ).save()


def _map_file_names(
    files: DataFrame,
    generate_rows: Callable[[Iterable[str]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `generate_rows` to the file names in each partition."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (name for batch in batches for name in batch["file_name"].to_pylist())
        for rows in batched(generate_rows(names), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    return files.select("file_name").mapInArrow(map_partition, schema)


def _matches(file_name: str, patterns: Sequence[str]) -> bool:
    def glob_to_regex(pattern: str) -> str:
        tokens = re.split(r"(\*\*/|\*\*|\*|\?)", pattern)
        return "".join(WILDCARDS.get(token) or re.escape(token) for token in tokens)

    return any(
        re.fullmatch(glob_to_regex(pattern), file_name, re.DOTALL)
        for pattern in patterns
    )
