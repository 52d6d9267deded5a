"""Downsample old points to hourly and daily summaries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from uptake.functions.periods import DAY, HOUR, period_start, to_whole_seconds
from uptake.operators.aggregates import SUMMARY_FIGURES, merge_summaries, summarise
from uptake.operators.distribution import (
    repartition_by_day,
    null_safe_join,
    materialize,
)
from uptake.operators.series import current_points
from uptake.schemas import field_key
from uptake.sources.point_store import PointStore, with_day
from uptake.sources.tables import WRITE_COLUMNS, Part, Table


class TieredStore:
    """A store that downsamples points to hourly and then daily summaries as they age.

    Each summary records the `seconds` of the day it has aggregated. After a day expires, late
    points can therefore be distinguished from duplicates by key and timestamp rather than `seq`.
    """

    def __init__(self, spark: SparkSession, store: str, summaries: str):
        self.raw = PointStore(spark, store)
        self.summaries = Table(spark, summaries, partition_by=["day"])

    def roll_up(self, hourly_from: date, raw_from: date, quarantine_path: str) -> None:
        """Roll up days before `raw_from` by hour, and days before `hourly_from` by day.

        A run can safely be interrupted: raw points expire only after their summaries are written,
        and no second is counted twice. An update to an already aggregated second cannot be applied,
        so it is quarantined unless it is a confirmed duplicate.
        """
        if hourly_from > raw_from:
            raise ValueError(
                f"hourly summaries cannot start at {hourly_from}, after {raw_from}"
            )
        is_daily = col("day") < hourly_from
        expiring_parts = [
            part for part in self.raw.parts() if part.partition < raw_from.isoformat()
        ]
        affected_days = {part.partition for part in expiring_parts}
        if self.summaries.parts():
            expiring_hourly = self.summaries.read().where(
                is_daily & (col("tier") == "hour")
            )
            affected_days.update(self.summaries.partitions_in(expiring_hourly))
        if not affected_days:
            return

        def get_period_cols(ts_col: str) -> list[str | Column]:
            start = when(is_daily, period_start(ts_col, DAY)).otherwise(
                period_start(ts_col, HOUR)
            )
            return ["day", start.alias("period_start")]

        def summarise_points(points: DataFrame) -> DataFrame:
            seconds = sort_array(collect_list(_second_of_day())).alias("seconds")
            return summarise(
                points,
                get_period_cols("ts"),
                seconds,
                bit_xor(_point_hash()).alias("checksum"),
            )

        points, summary_parts = self._current(expiring_parts), self.summaries.parts(
            affected_days
        )
        if summary_parts:
            points, existing_summaries = self._compared(points, summary_parts)
            points = materialize(points, "expiring")
            _quarantine_corrections(points, quarantine_path)
            summaries = merge_summaries(
                summarise_points(points.where("counted IS NULL")).unionByName(
                    existing_summaries
                ),
                get_period_cols("period_start"),
                sort_array(flatten(collect_list("seconds"))).alias("seconds"),
                bit_xor("checksum").alias("checksum"),
            )
        else:
            summaries = summarise_points(points)
        tier = when(is_daily, "day").otherwise("hour")
        self.summaries.replace(
            summaries.withColumn("tier", tier),
            summary_parts,
            arranged=not summary_parts,
        )
        self.raw.retire(expiring_parts)

    def read(self) -> DataFrame:
        """Read all tiers with a common schema, treating each raw point as a one-point summary."""
        raw_parts = self.raw.parts()
        summary_parts = self.summaries.parts()
        shared_days = {part.partition for part in raw_parts} & {
            part.partition for part in summary_parts
        }
        points = self._current(
            [part for part in raw_parts if part.partition not in shared_days]
        )
        if shared_days:
            late_points = self._current(
                [part for part in raw_parts if part.partition in shared_days]
            )
            late_points, _ = self._compared(
                late_points,
                [part for part in summary_parts if part.partition in shared_days],
            )
            new_points = late_points.where("counted IS NULL").drop("counted")
            points = points.unionByName(new_points, allowMissingColumns=True)
        tiers = points.withColumns(
            {
                **dict.fromkeys(SUMMARY_FIGURES, col("value")),
                "n_points": lit(1).cast("bigint"),
                "period_start": col("ts"),
                "tier": lit("raw"),
            }
        )
        if summary_parts:
            summaries = self.summaries.scan(summary_parts).drop(*WRITE_COLUMNS)
            tiers = tiers.unionByName(summaries, allowMissingColumns=True)
        key_cols = field_key(tiers.drop("tier"))
        return tiers.select(*key_cols, "period_start", "tier", *SUMMARY_FIGURES)

    def _current(self, parts: list[Part]) -> DataFrame:
        log = self.raw.log(parts)
        points = with_day(log.select(*field_key(log), "value", "ts", "seq"))
        return current_points(
            repartition_by_day(points, *field_key(points)), within=["day"]
        )

    def _compared(
        self, points: DataFrame, parts: list[Part]
    ) -> tuple[DataFrame, DataFrame]:
        """Left join each point to the summary that already includes its second, as `counted`.

        Returns the joined points and the summaries.
        """
        summaries = self.summaries.scan(parts).drop("tier", *WRITE_COLUMNS)
        key_cols = list(dict.fromkeys([*field_key(points), *field_key(summaries)]))
        points, summaries = (
            df.withColumns(
                {c: lit(None).cast("string") for c in key_cols if c not in df.columns}
            )
            for df in (points, summaries)
        )
        stat_cols = (
            "period_start",
            "checksum",
            "min_value",
            "max_value",
            "last_ts",
            "last_value",
        )
        aggregated_seconds = summaries.select(
            *key_cols,
            "day",
            explode("seconds").alias("second"),
            struct(*stat_cols).alias("counted"),
        )
        keyed_points = points.withColumn("second", _second_of_day())
        joined = null_safe_join(
            keyed_points, aggregated_seconds, [*key_cols, "day", "second"], "left"
        )
        return joined.drop("second"), summaries


def _quarantine_corrections(points: DataFrame, quarantine_path: str) -> None:
    """Quarantine points for already aggregated seconds whose value may have changed."""
    key_cols = field_key(points)
    summary = col("counted")
    value = col("value")
    checksum = bit_xor(_point_hash()).over(
        Window.partitionBy(*key_cols, "counted.period_start")
    )
    is_duplicate = (
        (checksum == summary["checksum"])
        | ((value == summary["min_value"]) & (value == summary["max_value"]))
        | ((value == summary["last_value"]) & (col("ts") == summary["last_ts"]))
    )
    matched = points.where(summary.isNotNull()).withColumn("is_repeat", is_duplicate)
    columns = ["seq", *key_cols, "value", "ts"]
    corrections = matched.where("NOT is_repeat").select(
        *columns, lit("expired").alias("reason")
    )
    Table(points.sparkSession, quarantine_path).append_new(corrections, columns)


def _second_of_day() -> Column:
    return pmod(unix_seconds("ts"), to_whole_seconds(DAY)).cast("int")


def _point_hash() -> Column:
    return xxhash64("ts", "value")
