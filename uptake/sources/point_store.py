"""The time series store: a log of points, partitioned by UTC day."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when
from pyspark.sql.types import StructType

from uptake.functions.periods import as_utc, to_utc_date
from uptake.operators.distribution import null_safe_join, group_window
from uptake.schemas import POINTS, field_key
from uptake.sources.tables import (
    WRITE_COLUMNS,
    Part,
    Table,
    generate_write_id,
    find_fragmented_parts,
)

# Merged points have no feed sequence number, so any message stored later takes precedence.
MERGE, MERGED_SEQ = "merge", -1


def with_day(df: DataFrame, time_column: str = "ts") -> DataFrame:
    """Add the `day` partition column."""
    return df.withColumn("day", to_utc_date(time_column))


def drop_overridden(writes_df: DataFrame) -> DataFrame:
    """Drop the rows of `PointStore.writes` that a later merge has overridden.

    Rows from other sources, where `written` is null, are always kept.
    """
    point_window = group_window("day", "ts", *field_key(writes_df))
    is_overridden = col("written") < F.max("_merged_at").over(point_window)
    flagged_df = writes_df.withColumn("overridden", coalesce(is_overridden, lit(False)))
    return flagged_df.where(~col("overridden")).drop(
        "overridden", "written", "_merged_at"
    )


class PointStore(Table):
    """A write log of time series points.

    A merge overrides all earlier writes to the same points. Among a point's remaining rows, the
    one with the highest `seq` (its message's feed sequence number) is current.

    Files are sorted by the columns that charts filter on, so Parquet statistics let readers skip
    most of a daily partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            f"{POINTS}, day date",
            partition_by=["day"],
            sort_by=["measurement", "platform", "field"],
        )

    def points(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the log for `days` (default: all), without the extra counts some jobs store."""
        log_df = self.log(self.parts(days))
        return log_df.select(*field_key(log_df), "value", "ts", "seq")

    def log(self, parts: Sequence[Part]) -> DataFrame:
        """Read the rows in `parts` not overridden by a merge. A point's highest `seq` is current."""
        return self._marked(parts).where(~col("overridden")).drop("overridden")

    def writes(self) -> DataFrame:
        """Read all rows, for jobs that already shuffle them and then apply `drop_overridden`."""
        df = self.scan(self.parts())
        merged_at = when(col("write").startswith(MERGE), col("written")).alias(
            "_merged_at"
        )
        key_cols = field_key(df.drop("write", "day"))
        return df.select(*key_cols, "value", "ts", "seq", "written", merged_at)

    def add_writes(self, log_df: DataFrame) -> None:
        """Append points with their original `seq`, skipping writes that are already stored."""
        self.append_new(with_day(log_df), ["seq", *field_key(log_df), "ts"])

    def merge(self, updates_df: DataFrame, arranged: bool = False) -> list[Part]:
        """Upsert points and return the parts created by this write.

        Existing data is neither read nor rewritten; that work is deferred to compaction.
        """
        write_id = generate_write_id(MERGE)
        df = with_day(updates_df.withColumn("seq", lit(MERGED_SEQ).cast("bigint")))
        self.append(df, write_id, arranged)
        return self.parts_of(write_id)

    def compact(self, days: Collection[str] | None = None) -> None:
        """Rewrite `days` with one row per point. Defaults to the days with multiple writes.

        Each row keeps the highest `seq` seen for its point, so an overridden message stays
        overridden if it is re-ingested. Safe to run concurrently with ingestion.
        """
        if parts := (
            find_fragmented_parts(self.parts()) if days is None else self.parts(days)
        ):
            flagged_df = self._marked(parts)
            latest_value = max_by("value", when(~col("overridden"), col("seq"))).alias(
                "value"
            )
            key_cols = field_key(flagged_df)
            latest_df = flagged_df.groupBy(*key_cols, "ts", "day").agg(
                latest_value, F.max("seq").alias("seq")
            )
            self.replace(
                latest_df.select(*key_cols, "value", "ts", "seq", "day"), parts
            )

    def covering(self, start: datetime, stop: datetime) -> DataFrame:
        """Read the log for the days overlapping a time range, pruning all other partitions."""
        first_day, last_day = (as_utc(ts).date().isoformat() for ts in (start, stop))
        return self.points(
            {p.partition for p in self.parts() if first_day <= p.partition <= last_day}
        )

    def _marked(self, parts: Sequence[Part]) -> DataFrame:
        """Read rows with an `overridden` flag, joining only parts older than a merge of their day."""
        merge_parts = [part for part in parts if part.write.startswith(MERGE)]
        merged_at = {part.partition: part.written for part in merge_parts}
        older_parts = {
            part for part in parts if part.written < merged_at.get(part.partition, 0)
        }
        newer_df = self.scan([part for part in parts if part not in older_parts]).drop(
            *WRITE_COLUMNS
        )
        newer_df = newer_df.withColumn("overridden", lit(False))
        if not older_parts:
            return newer_df
        older_df, merges_df = (
            self.scan(subset).drop("write")
            for subset in (sorted(older_parts), merge_parts)
        )
        older_df = older_df.unionByName(merges_df.limit(0), allowMissingColumns=True)
        merges_df = merges_df.unionByName(older_df.limit(0), allowMissingColumns=True)
        join_keys = [*field_key(older_df), "ts"]
        latest_merge_df = merges_df.groupBy(*join_keys).agg(
            F.max("written").alias("merged_at")
        )
        is_overridden = coalesce(col("written") < col("merged_at"), lit(False))
        flagged_df = null_safe_join(
            older_df, latest_merge_df, join_keys, "left"
        ).withColumn("overridden", is_overridden)
        return flagged_df.drop("written", "merged_at").unionByName(
            newer_df, allowMissingColumns=True
        )

    def _schema_of(self, parts: Sequence[Part]) -> StructType:
        """Return the stored schema when available, since writes may add tag columns."""
        return self._stored_schema(parts) if parts else self.schema
