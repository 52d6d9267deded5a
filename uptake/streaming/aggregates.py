"""Continuously updated tables maintained by Spark's stateful aggregation.

Each micro-batch is partially aggregated within its tasks before it reaches the state store, so a
hot series costs only one state update per batch. Only changed rows are written.

Late data is never dropped, so state keyed by time grows without bound, on disk in RocksDB.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    explode,
    lit,
    map_contains_key,
    map_from_arrays,
    max_by,
)

from uptake.functions.periods import DAY, to_utc_date, event_window
from uptake.operators import aggregates
from uptake.operators.distribution import cached, null_safe_join
from uptake.operators.messages import DecodingConfig, decode, message_digest, to_points
from uptake.operators.series import recency_key
from uptake.schemas import field_key, series_key
from uptake.sources.keyed_tables import KeyedTable
from uptake.sources.tables import WRITE_COLUMNS, Batch, Table
from uptake.streaming.runner import Job


def distinct_points(
    messages: DataFrame,
    config: DecodingConfig = DecodingConfig(),
    field: str | None = None,
) -> DataFrame:
    """Deduplicate a message stream and decode it into points, optionally for a single field."""
    decoded = decode(_deduplicate_within_partitions(messages), config).where(
        col("reason").isNull()
    )
    if field:
        decoded = decoded.where(map_contains_key("fields", field))
    deduplicated = decoded.withColumn("digest", message_digest()).dropDuplicates(
        ["digest", "ts"]
    )
    points = to_points(deduplicated, config)
    return points.where(col("field") == field) if field else points


def _deduplicate_within_partitions(messages: DataFrame) -> DataFrame:
    """Apply map-side deduplication, which `dropDuplicates` does not do on a stream.

    Otherwise every copy of a heavily duplicated message would be decoded and shuffled to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(["topic", "payload"], use_threads=False)
            earliest = grouped.aggregate([("seq", "min")]).rename_columns(
                {"seq_min": "seq"}
            )
            yield from earliest.select(batch.schema.names).to_batches()

    projected = messages.select("seq", "topic", "payload")
    return projected.mapInArrow(deduplicate_batches, projected.schema)


def latest_values(points: DataFrame, output: str) -> Job:
    """Maintain each field's latest point. Corrections overwrite it, but late points do not."""
    keys = field_key(points)
    latest_cols = (
        max_by(name, recency_key()).alias(name) for name in ("ts", "value", "seq")
    )
    return _build_upsert_job(points.groupBy(*keys).agg(*latest_cols), keys, output)


def histogram(points: DataFrame, bounds: Sequence[float], output: str) -> Job:
    """Maintain each field's all-time count of values at or below each bucket bound `le`."""
    keys = field_key(points)
    counts = map_from_arrays(
        lit(aggregates.border_labels(bounds)),
        array(*aggregates.cumulative_counts(bounds)),
    )
    buckets = (
        points.groupBy(*keys)
        .agg(counts.alias("counts"))
        .select(*keys, explode("counts").alias("le", "n_cumulative"))
    )
    return _build_upsert_job(buckets, [*keys, "le"], output)


def basic_stats(points: DataFrame, period: timedelta, output: str) -> Job:
    """Maintain the count, min, max, mean, sum and dispersion of each field per period."""
    keys = field_key(points)
    stats = (
        points.groupBy(*keys, event_window("ts", period))
        .agg(*aggregates.basic_stat_columns())
        .withColumns(
            {"window": col("window.start"), "day": to_utc_date("window.start")}
        )
        .withColumnRenamed("window", "period_start")
    )
    job = _build_upsert_job(
        stats, [*keys, "period_start"], output, partition_by=["day"]
    )
    return Job(job.stream, job.store_batch, lambda: job.read().drop("day"))


def top_k(points: DataFrame, k: int, output: str) -> Job:
    """Maintain each day's top `k` series by mean value. `points` should contain a single field.

    The new top k can normally be computed from the previous top k and the updated series. Other
    series can only enter if a late point lowers a top series' mean to the cutoff or below. To cover
    that case, all means are stored in a separate table, from which the day is fully re-ranked.
    """
    spark = points.sparkSession
    series_cols = series_key(points)
    daily = (
        points.groupBy(event_window("ts", DAY), *series_cols)
        .agg(avg("value").alias("mean_value"))
        .select(to_utc_date("window.start").alias("day"), *series_cols, "mean_value")
    )

    def rank_top_k(df: DataFrame) -> DataFrame:
        ranked = aggregates.top_k_per_group(
            df, ["day"], desc("mean_value"), series_cols, k
        )
        return ranked.select("day", "rank", *series_cols, "mean_value")

    means = KeyedTable(
        spark, f"{output}/means", daily.schema, series_cols, partition_by=["day"]
    )
    rankings = Table(
        spark,
        f"{output}/board",
        rank_top_k(means.read(())).schema,
        partition_by=["day"],
    )

    def find_candidates(prev_top: DataFrame, updates: DataFrame) -> DataFrame:
        keys = ["day", *series_cols]
        new_mean = col("new_value")
        prev_top = prev_top.withColumn(
            "last", F.min("mean_value").over(Window.partitionBy("day"))
        )
        joined = null_safe_join(
            updates.withColumnRenamed("mean_value", "new_value"), prev_top, keys
        )
        demoted = joined.where(
            (new_mean < col("mean_value")) & (new_mean <= col("last"))
        )
        rerank_days = rankings.partitions_in(demoted)
        unchanged = null_safe_join(prev_top, updates.select(*keys), keys, "left_anti")
        candidates = updates.union(unchanged.select(*updates.columns))
        return candidates.where(~col("day").isin(rerank_days)).unionByName(
            means.read(rerank_days)
        )

    def store_batch(updates: DataFrame, batch: Batch) -> None:
        with cached(updates):
            parts = rankings.parts(rankings.partitions_in(updates))
            means.upsert(updates, batch)
            prev_top = rankings.scan(parts).drop(*WRITE_COLUMNS)
            rankings.replace(
                rank_top_k(find_candidates(prev_top, updates) if parts else updates),
                parts,
            )

    return Job(daily, store_batch, rankings.read)


def _build_upsert_job(
    results: DataFrame,
    keys: Sequence[str],
    output: str,
    partition_by: Sequence[str] = (),
) -> Job:
    table = KeyedTable(results.sparkSession, output, results.schema, keys, partition_by)

    def store_batch(updates: DataFrame, _: Batch) -> None:
        # A replayed batch must be recomputed to restore the state; the upsert is idempotent.
        table.upsert(updates)

    return Job(results, store_batch, table.read)
