"""Streaming ingestion of metric files that other collectors write to a landing directory."""

import json
import uuid
from collections import deque
from collections.abc import Iterator
from datetime import timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from uptake.operators.distribution import cached
from uptake.sources import metric_files
from uptake.sources.filesystem import Folder, open_in_task
from uptake.sources.metric_files import FILES, FileChoice
from uptake.sources.point_store import with_day
from uptake.sources.tables import Batch, Table
from uptake.streaming.runner import Job

LEDGER_SCHEMA = f"{FILES}, outcome string, n_bad_lines bigint"

# Size batches by bytes to amortize their fixed overhead. Each file also adds an open cost in bytes.
MAX_BYTES_PER_BATCH = 256 * 2**20
OPEN_COST_BYTES = 4096
FILES_PER_TASK = 2000


class FileQueueDataSource(DataSource):
    """A streaming source that lists a directory's pending files, using the FILES schema.

    The directory acts as the queue, so the job must move each batch's files out of it. Processed
    file names are not tracked and can be reused.
    """

    @classmethod
    def name(cls) -> str:
        return "dropped_files"

    def schema(self) -> str:
        return FILES

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        folder, include, exclude, settle_secs, max_files, max_bytes = json.loads(
            self.options["wanted"]
        )
        file_filter = FileChoice(include, exclude, timedelta(seconds=settle_secs))
        return _FileQueueStreamReader(folder, file_filter, max_files or None, max_bytes)


class _FileQueueStreamReader(DataSourceStreamReader):
    """A reader whose offsets list each batch's files, oldest first, so replays get the same files.

    The directory is only listed again once every file in the backlog has been assigned to a batch.
    """

    def __init__(
        self,
        folder: str,
        file_filter: FileChoice,
        max_files: int | None,
        max_bytes: int,
    ):
        self.folder, self.choice = folder, file_filter
        self.max_files = max_files
        self.max_bytes = max_bytes
        self.backlog = deque()

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        self.backlog = self.backlog or deque(sorted(self._waiting()))
        files, batch_bytes = [], 0
        while (
            self.backlog
            and batch_bytes < self.max_bytes
            and len(files) != self.max_files
        ):
            mtime_ns, name, size = self.backlog.popleft()
            files.append((name, size, mtime_ns))
            batch_bytes += size + OPEN_COST_BYTES
        return (
            {"files": files, "listing": uuid.uuid4().hex}
            if files
            else self.initialOffset()
        )

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return list(
            map(InputPartition, list(batched(end["files"], FILES_PER_TASK)) or [()])
        )

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        """Yield file metadata. Skip moved files and defer modified ones to the next listing."""
        fs, base_path = open_in_task(self.folder)
        for name, size, mtime_ns in partition.value:
            entry = fs.get_file_info(f"{base_path}/{name}")
            if entry.is_file and (entry.size, entry.mtime_ns) == (size, mtime_ns):
                yield name, size, mtime_ns

    def _waiting(self) -> Iterator[tuple[int, str, int]]:
        for name, entry in metric_files.list_entries(
            self.folder, deep=self.choice.reaches(1)
        ):
            if (
                entry.is_file
                and self.choice.fits(name)
                and self.choice.is_settled(entry.mtime_ns)
            ):
                yield entry.mtime_ns, name, entry.size


def watch_folder(
    spark: SparkSession,
    folder: str,
    finished_folder: str,
    error_folder: str,
    output: str,
    file_filter: FileChoice = FileChoice(),
    max_files: int | None = None,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> Job:
    """Ingest each new file matching `file_filter`, then move it to the finished or error folder.

    A file with any malformed line is rejected entirely. Producers must either write to a temporary
    name and rename, or keep pauses shorter than the filter's settle time. A batch is full once it
    reaches `max_bytes` or, if given, `max_files`.

    The `points` and `ledger` tables are written under `output`. Files are moved last, based on the
    ledger, so a batch replayed after a crash writes no duplicates and completes the pending moves.
    """
    points = Table(
        spark, f"{output}/points", f"{metric_files.FILE_POINTS}, day date", ["day"]
    )
    ledger = Table(spark, f"{output}/ledger", LEDGER_SCHEMA)
    watched, finished, failed = (
        Folder(spark, p) for p in (folder, finished_folder, error_folder)
    )
    is_nested = (
        f"{f.qualified}/".startswith(f"{watched.qualified}/")
        for f in (finished, failed)
    )
    if file_filter.reaches(1) and any(is_nested):
        raise ValueError(f"files cannot be moved to a watched subfolder of {folder}")
    for directory in (watched, finished, failed):
        directory.create()

    def ingest_files(files: DataFrame, batch: Batch) -> None:
        lines = metric_files.read_lines(files, folder, file_filter.encoding)
        with cached(metric_files.parse_lines(lines).drop("line")) as parsed:
            valid_lines = metric_files.filter_valid_files(parsed)
            points.append(with_day(metric_files.lines_to_points(valid_lines)), batch)
            error_counts = parsed.groupBy("file_name").agg(
                count_if("is_bad").alias("n_bad_lines")
            )
            file_stats = files.join(error_counts, "file_name", "left").fillna(
                {"n_bad_lines": 0}
            )
            outcome = when(col("n_bad_lines") > 0, "error").otherwise("finished")
            ledger.append(file_stats.withColumn("outcome", outcome), batch)

    def store_batch(files: DataFrame, batch: Batch) -> None:
        with cached(files):
            if files.isEmpty():
                return
            if not ledger.has(batch):
                ingest_files(files, batch)
        dest = when(col("outcome") == "error", failed.qualified).otherwise(
            finished.qualified
        )
        processed_files = ledger.scan(ledger.parts_of(batch))
        metric_files.move_files(processed_files.withColumn("destination", dest), folder)

    def read_report() -> DataFrame:
        agg_cols = count("*").alias("n_points"), F.sum("value").alias("value_sum")
        file_totals = (
            points.scan(points.parts()).groupBy("write", "file_name").agg(*agg_cols)
        )
        return (
            ledger.scan(ledger.parts())
            .join(file_totals, ["write", "file_name"], "left")
            .fillna(0)
            .select("file_name", "outcome", "n_points", "value_sum", "n_bad_lines")
        )

    settle_secs = file_filter.settle.total_seconds()
    options = (
        watched.qualified,
        file_filter.take,
        file_filter.ignore,
        settle_secs,
        max_files,
        max_bytes,
    )
    spark.dataSource.register(FileQueueDataSource)
    stream = spark.readStream.load(
        format=FileQueueDataSource.name(), wanted=json.dumps(options)
    )
    return Job(stream, store_batch, read_report, is_queue=True)


def with_ignored_files(
    report: DataFrame, folder: str, file_filter: FileChoice = FileChoice()
) -> DataFrame:
    """Extend a `watch_folder` report with the files whose names do not match `file_filter`."""
    unmatched = metric_files.list_files(report.sparkSession, folder, file_filter).where(
        "NOT fits"
    )
    ignored = unmatched.select("file_name").withColumns(
        {"outcome": lit("ignored"), "n_points": lit(0), "value_sum": lit(0.0)}
    )
    return report.unionByName(ignored, allowMissingColumns=True)
