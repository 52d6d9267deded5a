"""Read a table from SQLite database files in parallel."""

import os
import re
import shutil
import sqlite3
import urllib.request
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import closing
from urllib.parse import quote

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from uptake.operators.distribution import shuffle_partitions
from uptake.sources.filesystem import Folder, open_in_task, scratch_folder

BYTES_PER_SPLIT = 64 * 2**20
ROWS_PER_BATCH = 20_000
DOWNLOAD_TIMEOUT_SECONDS = 60
LOCAL_FILE_SCHEME = "file:"

# Maximum total size of the databases copied to each executor's disk for one read.
HANDOUT_SETTING = "spark.uptake.sqlite.handoutLimitBytes"
HANDOUT_LIMIT_BYTES = 8 * 2**30


def read_sqlite(
    spark: SparkSession,
    sources: Sequence[str],
    table: str,
    schema: str,
    required_cols: Collection[str] = (),
    bytes_per_slice: int = BYTES_PER_SPLIT,
) -> DataFrame:
    """Read `table` from files on shared storage, directories of *.db files, or HTTP URLs.

    The read fails if a file lacks the table or any of `required_cols`. Other missing columns are
    filled with nulls.

    Each file is split into rowid ranges that are read in parallel, without loading the whole file
    into memory. SQLite needs random access, so files not mounted on the executors are copied to
    them. Copied files must have unique names and a total size within HANDOUT_SETTING. Mounted files
    have no size limit.
    """
    if not sources:
        raise ValueError("no database files were given")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    paths, sizes = zip(
        *(
            db_file
            for source in sources
            for db_file in _resolve_databases(spark, source)
        )
    )
    _distribute_files(
        spark,
        {
            p: size
            for p, size in zip(paths, sizes)
            if not p.startswith(LOCAL_FILE_SCHEME)
        },
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, size, split_index in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with closing(_connect(path, size)) as conn:
                query = _build_select(
                    conn, path, table, arrow_schema.names, required_cols
                )
                predicate = _build_split_predicate(
                    conn, table, split_index, size // bytes_per_slice + 1
                )
                cursor = conn.execute(f"{query} WHERE {predicate}")
                while rows := cursor.fetchmany(ROWS_PER_BATCH):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(arrow_schema))
                    )

    databases_df = spark.createDataFrame(pa.table({"path": paths, "size": sizes}))
    split_indices = sequence(lit(0), floor(col("size") / bytes_per_slice))
    splits_df = databases_df.withColumn("number", explode(split_indices))
    return splits_df.repartition(shuffle_partitions(splits_df)).mapInArrow(
        read_splits, schema
    )


def _resolve_databases(spark: SparkSession, source: str) -> list[tuple[str, int]]:
    """Resolve a file, directory or URL to (qualified path, size) pairs, downloading URLs first."""
    location = Folder(
        spark, _download(spark, source) if re.match("https?://", source) else source
    )
    sizes = location.file_sizes()
    source_path = location.qualified
    if db_files := [
        (p, size) for p, size in sizes.items() if p == source_path or p.endswith(".db")
    ]:
        return db_files
    raise FileNotFoundError(f"there is no database file in {source}")


def _distribute_files(spark: SparkSession, sizes: Mapping[str, int]) -> None:
    """Copy files to every executor, raising ValueError if their total size exceeds the limit."""
    max_bytes = int(spark.conf.get(HANDOUT_SETTING, str(HANDOUT_LIMIT_BYTES)))
    if (total_bytes := sum(sizes.values())) > max_bytes:
        raise ValueError(
            f"{total_bytes} bytes of databases are too many to copy to every executor: mount their"
            f" storage on the executors and give {LOCAL_FILE_SCHEME} paths, or raise {HANDOUT_SETTING}"
        )
    for path in sizes:
        spark.sparkContext.addFile(quote(path, safe="/:@"))


def _download(spark: SparkSession, url: str) -> str:
    """Stream a file from `url` to shared storage in a Spark task and return its path."""
    path = f"{scratch_folder(spark, 'download').qualified}/{uuid.uuid4().hex}.db"

    def download_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, dst_path = open_in_task(path)
        with (
            urllib.request.urlopen(url, timeout=DOWNLOAD_TIMEOUT_SECONDS) as response,
            fs.open_output_stream(dst_path) as stream,
        ):
            shutil.copyfileobj(response, stream)
        return batches

    spark.range(1, numPartitions=1).mapInArrow(download_file, "id long").collect()
    return path


def _connect(path: str, expected_size: int) -> sqlite3.Connection:
    is_mounted = path.startswith(LOCAL_FILE_SCHEME)
    local_path = (
        open_in_task(path)[1] if is_mounted else SparkFiles.get(path.rpartition("/")[2])
    )
    if os.path.getsize(local_path) != expected_size:
        raise OSError(f"{path} has changed while this application ran")
    return sqlite3.connect(f"file:{quote(local_path)}?mode=ro&immutable=1", uri=True)


def _build_select(
    conn: sqlite3.Connection,
    path: str,
    table: str,
    columns: Sequence[str],
    required_cols: Collection[str],
) -> str:
    """Validate that the table exists and has the required columns, then build its SELECT."""
    cursor = conn.execute("SELECT lower(name) FROM pragma_table_info(?)", [table])
    existing_cols = {name for (name,) in cursor}
    if not existing_cols:
        raise ValueError(f"{path} has no table {table}")
    if missing_cols := sorted(set(required_cols) - existing_cols):
        raise ValueError(f"table {table} in {path} lacks the columns {missing_cols}")
    projection = ", ".join(
        _quote_identifier(c) if c in existing_cols else "NULL" for c in columns
    )
    return f"SELECT {projection} FROM {_quote_identifier(table)}"


def _build_split_predicate(
    conn: sqlite3.Connection, table: str, split_index: int, num_splits: int
) -> str:
    """Build the predicate for one split. A table without rowids is read entirely by the first."""
    if not (row_id_range := _get_row_id_range(conn, table)):
        return f"{split_index} = 0"
    min_id, max_id = row_id_range
    start, end = (
        min_id + (max_id - min_id + 1) * i // num_splits
        for i in (split_index, split_index + 1)
    )
    return f"rowid BETWEEN {start} AND {end - 1}"


def _get_row_id_range(conn: sqlite3.Connection, table: str) -> tuple[int, int] | None:
    """Return the minimum and maximum rowid, or None if the table is empty or has no rowids."""
    try:
        min_id, max_id = (
            conn.execute(
                f"SELECT {agg_func}(rowid) FROM {_quote_identifier(table)}"
            ).fetchone()[0]
            for agg_func in ("min", "max")
        )
    except sqlite3.OperationalError:
        return None
    return None if min_id is None else (min_id, max_id)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
