"""Deduplicate, filter, downsample, align and gap-fill stored time series.

Functions with a `log` parameter take raw writes and resolve rewrites themselves (last write wins).
Those with a `points` parameter expect current points, already deduplicated to one row each.

Timestamps have one-second resolution, so even a dense series has at most 86,400 current points per
day. Window functions over points are partitioned by such bounded periods; those over a whole series
operate on one summary row per period.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from uptake.functions.periods import (
    DAY,
    MINUTE,
    WEEK,
    to_utc_date,
    timestamp_literal,
    period_start,
    seconds_between,
    to_whole_seconds,
)
from uptake.operators.distribution import repartition_by_day, join_lookup, materialize
from uptake.schemas import field_key, series_key


def repartition_by_time(log: DataFrame, *ignored_tags: str) -> DataFrame:
    """Add `day` and apply `repartition_by_day` to co-locate rows by series and timestamp."""
    key = series_key(log.drop(*ignored_tags))
    return repartition_by_day(log.withColumn("day", to_utc_date("ts")), "ts", *key)


def current_points(log: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate a log, keeping the latest write for each series, field and timestamp.

    The `within` columns extend the deduplication key. Including `day` avoids a shuffle when the log
    is already partitioned by it.
    """
    extra_columns = set(log.columns) - {*field_key(log), *within, "ts", "value", "seq"}
    extra_aggs = (max_by(name, "seq").alias(name) for name in sorted(extra_columns))
    return _resolve(log, *extra_aggs, within=within).select(*log.columns)


def count_rewrites(log: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return `current_points` with counts of log rows (`n_rows`) and distinct values per point."""
    key = [*field_key(log), "ts", *within]
    by_value = log.groupBy(*key, "value").agg(
        F.max("seq").alias("seq"), count("*").alias("n")
    )
    count_aggs = F.sum("n").alias("n_rows"), count("*").alias("n_values")
    with_counts = _resolve(by_value, *count_aggs, within=within)
    return with_counts.select(*log.columns, "n_rows", "n_values")


def count_writes(log: DataFrame) -> DataFrame:
    """Return the current points with the number of writes to each."""
    return _resolve(log, count("*").alias("n_writes")).select(*log.columns, "n_writes")


def _resolve(
    log: DataFrame, *extra_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    return log.groupBy(*field_key(log), "ts", *within).agg(
        max_by("value", "seq").alias("value"), F.max("seq").alias("seq"), *extra_aggs
    )


def append_as_latest_write(log: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append `incoming` current points as one write, replacing their `seq` with the log's next."""
    max_seq = coalesce(log.agg(F.max("seq")).scalar(), lit(0))
    return log.unionByName(incoming.withColumn("seq", max_seq + 1))


def preview_merge(log: DataFrame, incoming: DataFrame) -> DataFrame:
    """Preview an upsert of `incoming`, returning every point with its `old_value` and `outcome`."""
    key = [*field_key(log), "ts"]
    old = col("old_value")
    new = col("new_value")
    outcome = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    updates = incoming.select(*key, col("value").alias("new_value"))
    return (
        repartition_by_time(log.unionByName(updates, allowMissingColumns=True))
        .groupBy(*key, "day")
        .agg(max_by("value", "seq").alias("old_value"), F.max(new).alias("new_value"))
        .select(*key, coalesce(new, old).alias("value"), old, outcome.alias("outcome"))
    )


def merge_hosts(
    *sources: DataFrame, last: Column | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate points across hosts, setting `conflict` when their values differ.

    Readings are prioritized by source order, then host ascending (nulls last), then value
    descending. Readings matching the `last` predicate are treated as a lowest-priority source.
    See `current_points` for `within`.
    """
    prioritized = (
        source.withColumn("priority", lit(n)) for n, source in enumerate(sources)
    )
    readings = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), prioritized
    )
    priority = col("priority")
    if last is not None:
        readings = readings.withColumn(
            "priority", when(last, len(sources)).otherwise(priority)
        )
    key = [*field_key(readings.drop("host")), "ts", *within]
    max_values = (
        F.max(when(priority == n, col("value"))) for n in range(len(sources) + 1)
    )
    by_host = readings.groupBy(*key, "host").agg(
        F.min("priority").alias("priority"),
        coalesce(*max_values).alias("best"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        count("*").alias("n"),
    )
    preferred = F.min(
        struct("priority", isnull("host").alias("is_unnamed"), "host", "best")
    )
    # Spark uses sort-based aggregation here; a leading hash column makes the sort cheap.
    merged = by_host.groupBy(xxhash64(*key).alias("_hash"), *key).agg(
        preferred["best"].alias("value"),
        preferred["host"].alias("host"),
        F.sum("n").alias("n_readings"),
        count("*").alias("n_hosts"),
        (F.min("least") != F.max("greatest")).alias("conflict"),
    )
    return merged.select(*merged.drop("_hash", *within).columns, *within)


def recency_key(earliest: bool = False) -> Column:
    """Return a sort key that is highest for the last write at the latest (or `earliest`) timestamp.

    Selecting a log row by this key avoids deduplicating first. Unlike a struct of `ts` and `seq`, a
    decimal lets Spark use hash aggregation instead of sort-based aggregation.
    """
    epoch_seconds = unix_seconds("ts").cast("decimal(14,0)")
    return epoch_seconds * lit(Decimal(-(2**64) if earliest else 2**64)) + col("seq")


def filter_fields(df: DataFrame, *fields: str) -> DataFrame:
    """Return the rows for the given fields."""
    return df.where(col("field").isin(*fields))


def series_filter(
    measurement: str,
    field: str,
    start: datetime,
    stop: datetime,
    tags: Mapping[str, str | Collection[str] | None],
) -> Column:
    """Return a predicate for one field from `start` (inclusive) to `stop` (exclusive).

    Each tag in `tags` must equal the given string, be in the given collection, or be null for None.
    """
    predicate = (
        (col("measurement") == measurement)
        & (col("field") == field)
        & (col("ts") >= timestamp_literal(start))
        & (col("ts") < timestamp_literal(stop))
    )
    for name, values in tags.items():
        if values is None:
            predicate &= col(name).isNull()
        else:
            predicate &= col(name).isin(
                [values] if isinstance(values, str) else list(values)
            )
    return predicate


def read_series(
    log: DataFrame,
    measurement: str,
    field: str,
    start: datetime,
    stop: datetime,
    tags: Mapping[str, str | Collection[str] | None] | None = None,
) -> DataFrame:
    """Return the current values matching `series_filter`, which is pushed down to the scan."""
    filtered_log = log.where(series_filter(measurement, field, start, stop, tags or {}))
    return current_points(filtered_log).select(*series_key(log), "ts", "value")


def validate_step(step: timedelta) -> None:
    """Raise ValueError if the chart step is below the store's supported minimum of one minute."""
    if step < MINUTE:
        raise ValueError(f"the step must be at least one minute, got {step}")


def downsample(points: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Compute the last, mean, minimum and maximum value for each non-empty step."""
    validate_step(step)
    return points.groupBy(
        *field_key(points), period_start("ts", step).alias("step_start")
    ).agg(
        max_by("value", "ts").alias("last_value"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        count("*").alias("n_points"),
    )


def daily_closes(log: DataFrame) -> DataFrame:
    """Return the latest value for each series, field and `day` as `close`."""
    return log.groupBy(*field_key(log), to_utc_date("ts").alias("day")).agg(
        max_by("value", recency_key()).alias("close")
    )


def daily_gains(closes: DataFrame) -> DataFrame:
    """Compute the day-over-day `gain` in `close`, omitting days with no close the day before."""
    window = Window.partitionBy(*field_key(closes)).orderBy("day")
    is_next_day = datediff("day", lag("day").over(window)) == 1
    gain = when(is_next_day, col("close") - lag("close").over(window))
    return closes.withColumn("gain", gain).where(col("gain").isNotNull())


def latest_values(
    log: DataFrame, as_of: datetime, lookback: timedelta = WEEK
) -> DataFrame:
    """Return each field's latest value at `as_of`, its age, and its `change` over `lookback`."""
    baseline_recency = when(
        col("ts") <= timestamp_literal(as_of - lookback), recency_key()
    )
    key = field_key(log)
    return (
        log.where(col("ts") <= timestamp_literal(as_of))
        .groupBy(*key)
        .agg(
            F.max("ts").alias("ts"),
            max_by("value", recency_key()).alias("value"),
            max_by("value", baseline_recency).alias("earlier"),
        )
        .select(
            *key,
            "ts",
            "value",
            seconds_between("ts", timestamp_literal(as_of)).alias("age_seconds"),
            (col("value") - col("earlier")).alias("change"),
        )
    )


def fill_gaps(closes: DataFrame) -> DataFrame:
    """Forward-fill and linearly interpolate daily values from each field's first close to its last."""
    key = field_key(closes)
    window = Window.partitionBy(*key).orderBy("day")
    segments = closes.withColumns(
        {
            "length": coalesce(datediff(lead("day").over(window), "day"), lit(1)),
            "rise": coalesce(lead("close").over(window) - col("close"), lit(0.0)),
        }
    )
    offset = col("offset")
    return segments.withColumn(
        "offset", explode(sequence(lit(0), col("length") - 1))
    ).select(
        *key,
        date_add("day", offset).alias("day"),
        (offset == 0).alias("observed"),
        col("close").alias("carried"),
        (col("close") + col("rise") * offset / col("length")).alias("interpolated"),
    )


def collection_gaps(
    log: DataFrame, cutoff: datetime, threshold: timedelta
) -> DataFrame:
    """Find gaps longer than `threshold` in which no field of a series was polled.

    `gap_end` is null if the gap is still open at `cutoff`. No such gap fits inside a period of
    length `threshold`, so each period is first aggregated to its earliest and latest poll.
    """
    key = series_key(log)
    periods = (
        log.where(col("ts") < timestamp_literal(cutoff))
        .groupBy(*key, period_start("ts", threshold))
        .agg(F.min("ts").alias("first_poll"), F.max("ts").alias("gap_start"))
    )
    gap_end = lead("first_poll").over(Window.partitionBy(*key).orderBy("gap_start"))
    gap_seconds = seconds_between(
        "gap_start", coalesce("gap_end", timestamp_literal(cutoff))
    )
    return (
        periods.select(*key, "gap_start", gap_end.alias("gap_end"))
        .withColumn("gap_seconds", gap_seconds)
        .where(col("gap_seconds") > to_whole_seconds(threshold))
    )


def join_as_of(
    df: DataFrame, readings: DataFrame, on: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """As-of join each row to the latest reading within `tolerance`, as `known_value` and `known_ts`.

    `readings` must have the `on` columns, `ts`, `value` and `seq`. The highest `seq` breaks ties,
    and null join keys never match. Only distinct timestamps are aligned, partitioned by day, and
    each day's last reading is replicated to the following days within `tolerance`.
    """
    readings = (
        readings.dropna(subset=list(on))
        .groupBy(*on, "ts")
        .agg(max_by("value", "seq").alias("value"))
        .withColumn("day", to_utc_date("ts"))
    )
    later_days = sequence(
        date_add("day", 1), date_add("day", ceil(tolerance / DAY) or 1)
    )
    carried_forward = (
        readings.groupBy(*on, "day")
        .agg(F.max("ts").alias("ts"), max_by("value", "ts").alias("value"))
        .withColumn("day", explode(later_days))
    )
    lookup_keys = (
        df.select(*on, "ts").dropna().distinct().withColumn("day", to_utc_date("ts"))
    )
    timeline = (
        readings.unionByName(carried_forward)
        .select(*on, "day", "ts", struct("ts", "value").alias("reading"))
        .unionByName(lookup_keys, allowMissingColumns=True)
    )
    is_lookup = col("reading").isNull()
    window = (
        Window.partitionBy(*on, "day")
        .orderBy("ts", is_lookup)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        timeline.withColumn("known", F.last("reading", ignorenulls=True).over(window))
        .where(
            is_lookup & (seconds_between("known.ts", "ts") <= tolerance.total_seconds())
        )
        .withColumns({"known_value": col("known.value"), "known_ts": col("known.ts")})
        .select(struct(*on, "ts").alias("moment"), "known_value", "known_ts")
    )
    keyed = df.withColumns({"moment": struct(*on, "ts"), "row": F.hash(*df.columns)})
    joined = join_lookup(keyed, materialize(matches, "known"), "moment", "row")
    return joined.select(*df.columns, "known_value", "known_ts")
