"""Table maintenance jobs: loading, compaction and daily rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from uptake.operators.aggregates import SUMMARY_FIGURES, summarise
from uptake.operators.distribution import (
    BROADCAST_LIMIT_BYTES,
    repartition_by_day,
    estimated_bytes,
    group_window,
)
from uptake.operators.series import repartition_by_time, count_rewrites, current_points
from uptake.operators.usage import usage_history
from uptake.schemas import field_key
from uptake.sources.keyed_tables import KeyedTable, open_table
from uptake.sources.point_store import MERGE, PointStore, with_day
from uptake.sources.tables import Table


def load_points(log: DataFrame, store: str, arranged: bool = False) -> PointStore:
    """Overwrite a store with a log of points."""
    point_store = PointStore(log.sparkSession, store)
    point_store.replace(with_day(log), arranged=arranged)
    return point_store


def write_compacted(log: DataFrame, store: str) -> PointStore:
    """Overwrite a store with the log's deduplicated points and their rewrite counts."""
    return load_points(
        count_rewrites(repartition_by_time(log), within=["day"]), store, arranged=True
    )


def tidy(spark: SparkSession, path: str) -> list[str]:
    """Compact the small writes of any Parquet table and return its obsolete directories."""
    table = Table(spark, path)
    if parts := table.parts():
        has_merges = any(part.write.startswith(MERGE) for part in parts)
        (PointStore if has_merges else open_table)(spark, path).compact()
    return table.retired()


def build_daily_rollup(log: DataFrame, rollup: str) -> KeyedTable:
    """Aggregate a log by series, field and day. `touched` is false until a row is refreshed."""
    return _upsert_daily_rollup(
        repartition_by_day(with_day(log), *field_key(log)), rollup, touched=False
    )


def refresh_daily_rollup(
    log: DataFrame, changed_points: DataFrame, rollup: str
) -> KeyedTable:
    """Incrementally refresh a daily rollup from a log that already includes `changed_points`.

    Min and max cannot be corrected from an aggregate, so each affected (series, field, day) is
    recomputed from its points. No other rows are computed or written. If the log has a `day`
    column, as a store's rows do, other days are pruned from the scan.
    """
    key_cols = [*field_key(log), "day"]
    changed_points = with_day(changed_points)
    # Collect the days as strings because PySpark cannot create literals for very early dates.
    days = [
        day
        for (day,) in changed_points.select(col("day").cast("string"))
        .distinct()
        .collect()
    ]
    candidates = log if "day" in log.columns else with_day(log)
    candidates = candidates.where(col("day").isin(days))
    changed_keys = changed_points.select(*key_cols)
    if estimated_bytes(changed_points) <= BROADCAST_LIMIT_BYTES:
        key_hashes = broadcast(
            changed_keys.select(xxhash64(*key_cols).alias("_hash")).distinct()
        )
        candidates = candidates.join(
            key_hashes, xxhash64(*key_cols) == col("_hash"), "left_semi"
        )
    # Union the changed keys with the points so that filtering and aggregation share one shuffle.
    combined = candidates.unionByName(
        changed_keys.withColumn("_mark", lit(True)), allowMissingColumns=True
    )
    affected_points = (
        repartition_by_day(combined, *field_key(log))
        .withColumn("_is_affected", F.max("_mark").over(group_window(*key_cols)))
        .where("_is_affected AND _mark IS NULL")
        .drop("_is_affected", "_mark")
    )
    return _upsert_daily_rollup(affected_points, rollup, touched=True)


def _upsert_daily_rollup(log: DataFrame, rollup: str, touched: bool) -> KeyedTable:
    """Upsert daily summaries of a log already partitioned by `repartition_by_day` and field key."""
    key_cols = [*field_key(log), "day"]
    summaries = summarise(current_points(log, within=["day"]), ["day"]).select(
        *key_cols, *SUMMARY_FIGURES
    )
    summaries = summaries.withColumn("touched", lit(touched))
    table = KeyedTable(
        log.sparkSession, rollup, summaries.schema, key_cols, partition_by=["day"]
    )
    table.upsert(summaries, arranged=True)
    return table


def backfill_usage(countme: DataFrame, targets: DataFrame, history_path: str) -> Table:
    """Backfill usage history for the weeks in `countme`, overwriting only those partitions."""
    history = usage_history(countme, targets)
    table = Table(
        countme.sparkSession, history_path, history.schema, partition_by=["weeknum"]
    )
    table.replace(history, table.parts(table.partitions_in(countme)))
    return table
