"""Partitioned Parquet tables in which each write is stored in its own directory.

    TABLE/write=LABEL/written=MICROSECONDS/day=2024-01-15/part-....parquet

A table can be read with `spark.read.parquet(TABLE)`. Writes are staged in a hidden directory and
committed with an atomic rename. Micro-batch writes are idempotent because their directory is named
after the batch. Concurrent writers never share a file.

Data from earlier runs is never deleted. Replaced directories are moved to TABLE/_retired, which
Spark ignores. Until all of them have been moved, the replacing write lists them in a manifest.
"""

import logging
import time
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.types import StructType

from uptake.sources.filesystem import Folder, escape_glob

logger = logging.getLogger(__name__)

RETIRED, NOTE = "_retired", "_replaces"
WRITE_COLUMNS = ("write", "written")


class Batch(NamedTuple):
    """A micro-batch identifier. A table commits each batch at most once, even if it is replayed."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"batch-{self.stream}-{self.number}"


class Part(NamedTuple):
    """The output of one write for one partition. `level` is e.g. day=2024-01-15, or empty."""

    written: int
    write: str
    level: str = ""

    @property
    def partition(self) -> str:
        """The value of the first partition column, as a string."""
        return self.level.partition("=")[2]

    @property
    def path(self) -> str:
        """The part's directory, relative to the table root."""
        return f"write={self.write}/written={self.written}/{self.level}".rstrip("/")


class WriteConflict(RuntimeError):
    """A concurrent job replaced the same rows first. Nothing was committed; retry the job."""


class Table:
    """A directory-backed table. If `schema` is omitted, it is inferred from the data files.

    Writes shuffle rows by the partition columns. Pass `arranged=True` to skip the shuffle when the
    data is already partitioned that way.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.file_format = file_format
        self.options = dict(options or {})

    def parts(self, partitions: Collection[str] | None = None) -> list[Part]:
        """List the active parts of the given partitions (all by default), oldest first."""
        manifests = None
        # Retry the listing if a concurrent rewrite was committed or completed in the meantime.
        while manifests != (
            manifests := self.folder.matching(f"write=rewrite-*/{NOTE}*")
        ):
            replaced = {part for parts in self._notes().values() for part in parts}
            active = [part for part in self.parts_of("*") if part not in replaced]
        return [
            part
            for part in active
            if partitions is None or part.partition in partitions
        ]

    def parts_of(self, write_id: Batch | str) -> list[Part]:
        """List the parts of one write without listing the rest of the table."""
        paths = self.folder.matching(f"write={write_id}/written=*/*=*")
        if not paths and not self.partition_by:
            paths = self.folder.matching(f"write={write_id}/written=*")
        return sorted(map(_parse_part, paths))

    def has(self, write_id: Batch | str) -> bool:
        """Return whether a write has been committed, even if it was later replaced."""
        return self.folder.exists(f"write={write_id}") or self.folder.exists(
            f"{RETIRED}/{write_id}"
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default)."""
        return self.scan(self.parts(partitions)).drop(*WRITE_COLUMNS)

    def scan(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts, including the `write` ID and `written` timestamp columns."""
        schema = (
            StructType([*self._schema_of(parts)])
            .add("write", "string")
            .add("written", "long")
        )
        if not parts:
            return self.spark.read.schema(schema).parquet()
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.load(self._paths(parts), self.file_format).select(*schema.names)

    def partitions_in(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values. These are days or weeks, so the list is small."""
        values = df.select(self.partition_by[0]).distinct()
        return [row[0] for row in values.select(values[0].cast("string")).collect()]

    def append(
        self, df: DataFrame, write_id: Batch | str | None = None, arranged: bool = False
    ) -> None:
        """Append rows unless `write_id` is already committed. Empty input adds no directory."""
        if write_id is None or not self.has(write_id):
            self._write(df, str(write_id or generate_write_id("rows")), arranged)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose key is not in the table. The first key column must not be null.

        The anti-join only reads existing rows in the input's partitions and within its range of
        that column, so min/max statistics let Spark skip most files of a long history.
        """
        if self.parts():
            existing = self.read(self.partitions_in(df) if self.partition_by else None)
            min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).first()
            existing = existing.where(col(keys[0]).between(min_key, max_key))
            existing = existing.unionByName(df.limit(0), allowMissingColumns=True)
            existing = existing.select(struct(*keys).alias("stored_key"))
            df = df.join(existing, struct(*keys) == col("stored_key"), "left_anti")
        self.append(df)

    def replace(
        self, df: DataFrame, parts: Sequence[Part] | None = None, arranged: bool = False
    ) -> None:
        """Overwrite the whole table, or only the previously listed `parts`, with `df`.

        Concurrent appends are preserved. When `parts` is given, the rewrite inherits the timestamp
        of the newest one, so concurrent appends are still ordered after it.
        """
        written_at = parts[-1].written if parts else None
        if parts := self.parts() if parts is None else parts:
            # Rewrites of the same oldest part get the same ID, so only one of them can commit.
            write_id = f"rewrite-{uuid.uuid5(uuid.NAMESPACE_URL, parts[0].path).hex}"
            self._write(df, write_id, arranged, parts, written_at)
            self.retire(())
        else:
            self.append(df, arranged=arranged)

    def compact(self) -> None:
        """Compact each partition that spans multiple writes, leaving its rows unchanged."""
        if parts := find_fragmented_parts(self.parts()):
            self.replace(self.scan(parts).drop(*WRITE_COLUMNS), parts)

    def retire(self, parts: Collection[Part]) -> None:
        """Move parts to `_retired`, first completing any cleanup left by an interrupted job."""
        for manifest, replaced in self._notes().items():
            self._set_aside(replaced)
            self.folder.rename(manifest, f"{manifest}-done")
        self._set_aside(parts)

    def retired(self) -> list[str]:
        """List the paths of directories that the table no longer uses."""
        return [
            self.folder / f"{RETIRED}/{name}" for name in self.folder.names(RETIRED)
        ]

    def _schema_of(self, parts: Sequence[Part]) -> StructType:
        if self.schema is None and not parts:
            raise FileNotFoundError(f"there are no rows at {self.folder.path}")
        return self._stored_schema(parts) if self.schema is None else self.schema

    def _stored_schema(self, parts: Sequence[Part]) -> StructType:
        sample_paths = self._paths({part.write: part for part in parts}.values())
        reader = self.spark.read.options(basePath=self.folder.path, mergeSchema=True)
        return reader.parquet(*sample_paths).drop(*WRITE_COLUMNS).schema

    def _paths(self, parts: Collection[Part]) -> list[str]:
        return [escape_glob(self.folder / part.path) for part in parts]

    def _write(
        self,
        df: DataFrame,
        write_id: str,
        arranged: bool,
        replaces: Sequence[Part] = (),
        written_at: int | None = None,
    ) -> None:
        if self.partition_by and not arranged:
            # Rebalancing coalesces a small partition into one file and splits a large one.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.options(
            **self.options
        )
        with self.folder.draft() as staging_dir:
            path = self.folder / f"{staging_dir}/rows"
            writer.save(path, self.file_format, partitionBy=self.partition_by)
            # Use the commit time, so a slow write is not ordered before the data it overrides.
            timestamp_dir = f"written={written_at or time.time_ns() // 1000}"
            self.folder.rename(f"{staging_dir}/rows", f"{staging_dir}/{timestamp_dir}")
            if replaces:
                self.folder.write_text(
                    f"{staging_dir}/{NOTE}", "\n".join(p.path for p in replaces)
                )
                self.retire(())
                is_current = set(replaces) <= set(self.parts())
                if not (
                    is_current and self.folder.publish(staging_dir, f"write={write_id}")
                ):
                    raise WriteConflict(
                        f"{self.folder.path} was rewritten while this job ran"
                    )
            elif observation.get["rows"]:
                self.folder.publish(staging_dir, f"write={write_id}")
        logger.info(
            "%s: stored %s in place of %d folders",
            self.folder.path,
            write_id,
            len(replaces),
        )

    def _notes(self) -> dict[str, list[Part]]:
        manifests = self.folder.matching(f"write=rewrite-*/{NOTE}")
        return {
            path: list(map(_parse_part, self.folder.read_text(path).split("\n")))
            for path in manifests
        }

    def _set_aside(self, parts: Collection[Part]) -> None:
        parts_by_write = defaultdict(set)
        for part in parts:
            parts_by_write[part.write].add(part)
        for write_id, parts_to_retire in parts_by_write.items():
            self.folder.create(RETIRED)
            if parts_to_retire.issuperset(self.parts_of(write_id)):
                self.folder.rename(f"write={write_id}", f"{RETIRED}/{write_id}")
            else:
                for part in parts_to_retire:
                    self.folder.rename(part.path, f"{RETIRED}/{write_id}-{part.level}")


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), arranged: bool = False
) -> Table:
    """Create or overwrite the table at `path` with `df`, and return the table."""
    table = Table(df.sparkSession, path, df.schema, partition_by)
    table.replace(df, arranged=arranged)
    return table


def generate_write_id(prefix: str) -> str:
    """Generate a unique write ID with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex}"


def find_fragmented_parts(parts: Sequence[Part]) -> list[Part]:
    """Return the parts of every partition that spans multiple writes."""
    write_counts = Counter(part.level for part in parts)
    return [part for part in parts if write_counts[part.level] > 1]


def _parse_part(path: str) -> Part:
    write, written, *level = path.split("/")
    return Part(
        int(written.removeprefix("written=")), write.removeprefix("write="), *level
    )
