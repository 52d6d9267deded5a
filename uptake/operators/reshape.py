"""Convert between points (one value per row), metrics (a map of fields) and wide tables."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, map_from_entries, max_by, struct, when

from uptake.operators.distribution import collect_sorted
from uptake.schemas import series_key, tag_names


@dataclass
class Metric:
    """All fields of a series at one timestamp, as passed to user code. Missing tags are None."""

    measurement: str
    tags: dict[str, str | None]
    fields: dict[str, float]
    ts: datetime


def merge_fields(points: DataFrame, partition_columns: Sequence[str] = ()) -> DataFrame:
    """Group points into one metric per series and timestamp, with a `fields` map sorted by name.

    After `repartition_by_time`, include `day` in `partition_columns` to avoid another shuffle.
    """
    key = [*series_key(points), "ts", *partition_columns]
    metrics = collect_sorted(
        points,
        key,
        struct("field", "value"),
        "fields",
        arranged=bool(partition_columns),
    )
    return metrics.withColumn("fields", map_from_entries("fields"))


def split_fields(metrics: DataFrame) -> DataFrame:
    """Explode each metric into one point per field; the inverse of `merge_fields`."""
    return metrics.select(
        *series_key(metrics), explode("fields").alias("field", "value"), "ts"
    )


def pivot_fields(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pivot to one row per series and timestamp, with a column for each field's current value.

    The same aggregation selects the latest write, so the log is shuffled only once.
    """
    columns = (
        max_by("value", when(col("field") == field, col("seq"))).alias(field)
        for field in fields
    )
    return (
        log.where(col("field").isin(*fields))
        .groupBy(*series_key(log), "ts")
        .agg(*columns)
    )


def unpivot_fields(
    wide_df: DataFrame,
    fields: Sequence[str],
    name_column: str = "name",
    value_column: str = "value",
) -> DataFrame:
    """Unpivot the `fields` columns into one row per non-null value, preserving other columns."""
    id_columns = [column for column in wide_df.columns if column not in fields]
    return wide_df.unpivot(id_columns, list(fields), name_column, value_column).where(
        col(value_column).isNotNull()
    )


def apply_function(
    points: DataFrame,
    function: Callable[..., Metric | Iterable[Metric] | None],
    constants: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run `function(metric, **constants)` on every metric and return the resulting points.

    The function returns None, one metric or several. It may change anything, but can only set
    tags that are columns of `points`. A retried task calls it again for the same metrics.
    """
    tags = tag_names(points)
    metric_columns = ["measurement", struct(*tags).alias("tags"), "fields", "ts"]
    metrics = merge_fields(points).select(*metric_columns)
    known_tags, constants = frozenset(tags), dict(constants or {})

    def iter_output_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for input_metric in _iter_metrics(batch):
            result = function(input_metric, **constants)
            for metric in [result] if isinstance(result, Metric) else result or ():
                if not known_tags.issuperset(metric.tags):
                    raise ValueError(
                        f"no column for tags {sorted(set(metric.tags) - known_tags)}"
                    )
                yield metric.measurement, dict(metric.tags), dict(
                    metric.fields
                ), metric.ts

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(iter_output_rows(batch)), pa.struct(batch.schema))
            yield pa.RecordBatch.from_struct_array(rows)

    transformed = metrics.mapInArrow(transform_batches, metrics.schema)
    return split_fields(transformed.select("measurement", "tags.*", "fields", "ts"))


def _iter_metrics(batch: pa.RecordBatch) -> Iterator[Metric]:
    """Build metrics from whole columns, which is many times faster than converting row by row."""

    def to_list(column: pa.Array) -> list:
        return column.to_numpy(zero_copy_only=False).tolist()

    tags, fields = batch["tags"], batch["fields"]
    names = to_list(fields.keys)
    values = to_list(fields.items)
    tag_columns = tags.type.names
    rows = zip(
        to_list(batch["measurement"]),
        zip(*map(to_list, tags.flatten()), strict=True),
        pairwise(to_list(fields.offsets)),
        to_list(batch["ts"]),
        strict=True,
    )
    for measurement, tag_values, (start, end), ts in rows:
        metric_fields = dict(zip(names[start:end], values[start:end]))
        yield Metric(
            measurement,
            dict(zip(tag_columns, tag_values)),
            metric_fields,
            ts.replace(tzinfo=UTC),
        )
