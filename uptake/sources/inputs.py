"""Readers for the input tables in a data directory, each with its declared schema."""

from pyspark.sql import DataFrame, SparkSession

from uptake import schemas
from uptake.session import configure
from uptake.sources.filesystem import Folder
from uptake.sources.tables import Table

TABLES = (
    "targets",
    "endpoints",
    "snapshots",
    "countme",
    "messages",
    "points",
    "org_map",
    "metric_files",
    "archive_files",
)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in `schema` from a Parquet file or directory, or from a stored `Table`."""
    table = Table(spark, path, schema)
    if table.folder.matching("write=*"):
        return table.read()
    return spark.read.schema(schema).parquet(path)


class Inputs:
    """The input tables, read from NAME.parquet in `folder` unless overridden in `paths`."""

    def __init__(self, spark: SparkSession, folder: str, **paths: str):
        if unknown := sorted(paths.keys() - set(TABLES)):
            raise ValueError(f"there are no input tables named {unknown}")
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self.paths = paths

    def has(self, table: str) -> bool:
        """Return whether an input table exists."""
        return Folder(self.spark, self._path(table)).exists()

    def _path(self, table: str) -> str:
        return self.paths.get(table) or f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_table(self.spark, self._path(table), schema)

    @property
    def targets(self) -> DataFrame:
        """One row per measurement target."""
        return self._read("targets", schemas.TARGETS)

    @property
    def endpoints(self) -> DataFrame:
        """Request configuration for each polled source."""
        return self._read("endpoints", schemas.ENDPOINTS)

    @property
    def snapshots(self) -> DataFrame:
        """Fetched responses that have not been published yet."""
        return self._read("snapshots", schemas.SNAPSHOTS)

    @property
    def countme(self) -> DataFrame:
        """Weekly package repository hits by system attributes."""
        return self._read("countme", schemas.COUNTME)

    @property
    def messages(self) -> DataFrame:
        """Raw feed messages, as received."""
        return self._read("messages", schemas.MESSAGES)

    @property
    def points(self) -> DataFrame:
        """The time series write log, which may contain multiple versions of a point."""
        return self._read("points", schemas.POINTS)

    @property
    def org_map(self) -> DataFrame:
        """The lookup table mapping alternate spellings and former names to projects."""
        return self._read("org_map", schemas.ORG_MAP)

    @property
    def metric_files(self) -> DataFrame:
        """Text files received from other collectors, one file per row."""
        return self._read("metric_files", schemas.METRIC_FILES)

    @property
    def archive_files(self) -> DataFrame:
        """Text files from the store's archive, one file per row."""
        return self._read("archive_files", schemas.ARCHIVE_FILES)
