"""Tables maintained by streaming upserts, with one current row per key."""

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, lit, max_by, pmod
from pyspark.sql.types import StructType

from uptake.operators.distribution import null_safe_join
from uptake.sources.tables import Batch, Table, find_fragmented_parts

NUM_BUCKETS = 2**16
MAX_BUCKET_RANGES = 32
ROWS_PER_PAGE = 256


class KeyedTable:
    """A merge-on-read table that supports upserts by key.

    Changes are appended and readers take the latest row per key, so write cost scales with batch
    size. Files use small pages and are sorted by `slot`, a hash bucket of the key's string columns,
    so point lookups read only a few pages regardless of table size. `compact` is meant to run as a
    separate job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.columns = schema.names
        self.key = list(dict.fromkeys([*key, *partition_by]))
        string_cols = [
            field.name for field in schema if field.dataType.typeName() == "string"
        ]
        bucket_cols = [
            name for name in string_cols if name in key and name not in partition_by
        ]
        self.slot = pmod(F.hash(lit(0), *bucket_cols), NUM_BUCKETS)
        changelog_schema = (
            StructType(list(schema)).add("withdrawn", "boolean").add("slot", "integer")
        )
        options = {"parquet.page.row.count.limit": str(ROWS_PER_PAGE)}
        self.changes = Table(
            spark, path, changelog_schema, partition_by, ["slot"], options=options
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        return self._newest(self.changes.scan(self.changes.parts(partitions)))

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current rows matching `keys_df` on the key's string and partition columns."""
        if not (parts := self.changes.parts()):
            return self.read(())
        partition_value = concat_ws("", *self.changes.partition_by)
        pruning_values = keys_df.agg(
            collect_set(partition_value), collect_set(self.slot)
        ).first()
        partitions, buckets = map(set, pruning_values)
        changes_df = self.changes.scan(
            [part for part in parts if part.partition in partitions]
        )
        candidates_df = changes_df.where(_build_range_filter(sorted(buckets)))
        return self._newest(
            null_safe_join(
                candidates_df, keys_df.distinct(), keys_df.columns, "left_semi"
            )
        )

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, arranged: bool = False
    ) -> None:
        """Insert or replace rows by key. `df` must have at most one row per key."""
        self.changes.append(self._stamped(df, lit(False)), batch, arranged)

    def revise(
        self, before_df: DataFrame, after_df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Replace the stored rows `before_df` with `after_df`, writing only the difference."""
        diff_df = (
            after_df.select(*self.columns, lit(1).alias("weight"))
            .unionByName(before_df.select(*self.columns, lit(-1).alias("weight")))
            .groupBy(*self.columns)
            .agg(F.sum("weight").alias("weight"))
        )
        self.changes.append(
            self._stamped(diff_df.where("weight != 0"), col("weight") < 0), batch
        )

    def compact(self) -> None:
        """Rewrite partitions that span multiple writes, keeping one row per key."""
        if parts := find_fragmented_parts(self.changes.parts()):
            latest_df = self._newest(self.changes.scan(parts))
            self.changes.replace(self._stamped(latest_df, lit(False)), parts)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest row per key, excluding deleted keys.

        Within one write, a key's new row takes precedence over the tombstone for its old row.
        """
        version = 2 * col("written") + (~col("withdrawn")).cast("bigint")
        value_cols = [
            name for name in (*self.columns, "withdrawn") if name not in self.key
        ]
        return (
            changes_df.groupBy(*self.key)
            .agg(*(max_by(name, version).alias(name) for name in value_cols))
            .where(~col("withdrawn"))
            .select(*self.columns)
        )

    def _stamped(self, df: DataFrame, is_deleted: Column) -> DataFrame:
        annotated_cols = (
            col(c).alias(c, metadata={"key": c in self.key}) for c in self.columns
        )
        return df.select(
            *annotated_cols, is_deleted.alias("withdrawn"), self.slot.alias("slot")
        )


def open_table(spark: SparkSession, path: str) -> Table | KeyedTable:
    """Open a non-empty Parquet table, inferring schema, partitioning and any key from its files."""
    partition_cols = {
        part.level.partition("=")[0] for part in Table(spark, path).parts()
    }
    table = Table(spark, path, partition_by=sorted(partition_cols - {""}))
    schema = table.read().drop("withdrawn", "slot").schema
    key = [field.name for field in schema if field.metadata.get("key")]
    return KeyedTable(spark, path, schema, key, table.partition_by) if key else table


def _build_range_filter(buckets: Sequence[int]) -> str:
    """Build a range filter for Parquet page skipping, splitting sorted buckets at the widest gaps."""
    if not buckets:
        return "false"
    groups = np.split(
        buckets, np.sort(np.argsort(-np.diff(buckets))[: MAX_BUCKET_RANGES - 1]) + 1
    )
    return " OR ".join(
        f"(slot >= {group[0]} AND slot <= {group[-1]})" for group in groups
    )
