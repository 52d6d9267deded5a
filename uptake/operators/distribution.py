"""Partitioning, join and aggregation helpers for skewed data."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from uptake.sources.filesystem import scratch_folder

# Compared against Spark's size estimate, which for files is the compressed size.
BROADCAST_LIMIT_BYTES = 4 * 2**20

ROWS_PER_BLOCK = 100_000
ROWS_PER_TASK = 500_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, which is very large without statistics."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(rows: DataFrame, n_rows: int) -> list[int]:
    """Return `[n_partitions]` to unpack into `repartition`, or `[]` if the session default suffices."""
    n_partitions = ceil(n_rows / ROWS_PER_TASK)
    return [n_partitions] if n_partitions > shuffle_partitions(rows) else []


def repartition_by_day(rows: DataFrame, *key: str) -> DataFrame:
    """Range-partition by `day` into bounded-size partitions, splitting large days by `key`.

    Later aggregations whose grouping includes `day` and `key` need no further shuffle, nor do
    writes to a day-partitioned table. The input is counted and sampled first, so it should be
    cheap to read.
    """
    total_rows, max_day_rows = (
        rows.groupBy("day").count().agg(F.sum("count"), F.max("count")).first()
    )
    split_cols = key if (max_day_rows or 0) > ROWS_PER_TASK else ()
    return rows.repartitionByRange(
        *task_count(rows, total_rows or 0), "day", *split_cols
    )


def group_window(*key: str) -> WindowSpec:
    """Return a window partitioned by `key`, with a leading hash to make the sort cheaper."""
    return Window.partitionBy(xxhash64(*key), *key)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Spark inlines a column's expression into every filter that references it. It cannot inline
    through a generator, so the columns are produced by a single-row generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    Downstream steps reuse the result, and executor loss does not trigger recomputation.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label) / "rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context for reuse across writes. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def increasing_ids_after(last: int) -> Column:
    """Generate unique, non-consecutive IDs above `last` without coordination between tasks.

    IDs increase with partition index and row position, so add them in the stage that writes the rows.
    """
    return monotonically_increasing_id() + (last + 1)


def collect_sorted(
    rows: DataFrame, key: Sequence[str], item: Column, name: str, arranged: bool = False
) -> DataFrame:
    """Collect each group's items into a sorted array. Groups must be bounded in size.

    Map-side aggregation cannot shrink a collected list, so raw rows are shuffled instead. Set
    `arranged` to skip this if they are already partitioned by a subset of `key`. Spark groups by
    sorting, and a leading hash makes that much cheaper than comparing every tag column.
    """
    hashed = rows.withColumn("_hash", xxhash64(*key))
    return (
        (hashed if arranged else hashed.repartition("_hash"))
        .groupBy("_hash", *key)
        .agg(sort_array(collect_list(item)).alias(name))
        .drop("_hash")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `key` with null-safe equality, keeping the left side's key columns."""
    join_cols = {"_hash": xxhash64(*key), "_key": struct(*key)}
    keyed_right = right.withColumns(join_cols).drop(*key)
    return (
        left.withColumns(join_cols)
        .join(keyed_right, list(join_cols), how)
        .drop(*join_cols)
    )


def join_lookup(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str,
    how: str = "left",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join facts to a lookup table, handling skew in the join key.

    A table of up to `broadcast_limit` bytes is broadcast. Otherwise the join is salted: each hot
    key that would overfill a shuffle partition is split into as many buckets as it needs by hashing
    `salt_by`, and its lookup row is replicated for each bucket. There are fewer hot keys than
    partitions, so they are safe to collect and broadcast.
    """
    if estimated_bytes(table) <= broadcast_limit:
        return facts.join(broadcast(table), key, how)
    total_rows = facts.agg(count("*")).scalar()
    required_salts = F.ceil(col("count") / total_rows * shuffle_partitions(facts))
    salt_counts = (
        facts.groupBy(key).count().select(key, required_salts.alias("_shares"))
    )
    hot_keys = broadcast(
        facts.sparkSession.createDataFrame(salt_counts.where("_shares > 1").toArrow())
    )
    n_salts = coalesce("_shares", lit(1))
    salted_facts = null_safe_join(facts, hot_keys, [key], "left").select(
        *facts.columns, pmod(xxhash64(salt_by), n_salts).alias("_share")
    )
    replicated_table = null_safe_join(table, hot_keys, [key], "left").select(
        *table.columns, explode(sequence(lit(0), n_salts - 1)).alias("_share")
    )
    return salted_facts.join(replicated_table, [key, "_share"], how).drop("_share")


def with_quantile_blocks(
    rows: DataFrame, order: str, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Add `block`, which buckets the numeric `order` column into ranges with similar row counts.

    Boundaries are quantiles, so gaps and clusters in the values do not matter. Computing them scans
    the input, which should be cached or materialized.
    """
    n_blocks = ceil(rows.count() / rows_per_block)
    if n_blocks <= 1:
        return rows.withColumn("block", lit(0))
    boundaries = rows.approxQuantile(
        order, [i / n_blocks for i in range(1, n_blocks)], 0.25 / n_blocks
    )
    splits = sorted({-inf, *boundaries, inf})
    bucketed = Bucketizer(splits=splits, inputCol=order, outputCol="block").transform(
        rows
    )
    return bucketed.withColumn("block", col("block").cast("int"))


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    value: str,
    key: str,
    order: str,
) -> DataFrame:
    """Add column `name`, aggregating `value` over preceding rows with the same key (null if none).

    A plain window would sort each key in a single task. Instead, the input must have a `block`
    column that is non-decreasing in `order`. Windows run within each block, and only per-block
    totals are combined across blocks.
    """

    def preceding_window(partition_cols: list[str], order_col: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    block_totals = rows.groupBy(key, "block").agg(aggregate(value).alias(value))
    prefix_totals = block_totals.select(
        key,
        "block",
        aggregate(value).over(preceding_window([key], "block")).alias("_carried"),
    )
    within_block = aggregate(value).over(preceding_window([key, "block"], order))
    combined = coalesce(combine(col("_carried"), col("_within")), "_carried", "_within")
    return (
        rows.join(prefix_totals, [key, "block"])
        .withColumn("_within", within_block)
        .withColumn(name, combined)
        .drop("_carried", "_within")
    )
