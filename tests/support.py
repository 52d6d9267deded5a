"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from uptake.schemas import MESSAGES, POINTS, SERIES
from uptake.sources.inputs import TABLES

MONDAY = datetime(2024, 1, 1)


def timestamp_at(seconds: float = 0, **offset: float) -> datetime:
    """Return a naive UTC timestamp at the given offset from midnight on `MONDAY`."""
    return MONDAY + timedelta(seconds=seconds, **offset)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuples, treating naive timestamps as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema and tuples, treating naive timestamps as UTC."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with naive UTC timestamps."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = arrow_table.select(list(columns)) if columns else arrow_table
    values = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in selected.columns
    )
    return sort_rows(zip(*values, strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, using floats only as tie-breakers."""

    def sort_key(row: tuple) -> tuple[list, list]:
        non_float_key = [
            (1, v) if v is not None and not isinstance(v, float) else (0, 0)
            for v in row
        ]
        return non_float_key, [v if isinstance(v, float) else -math.inf for v in row]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance=1e-9
) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Compare large Arrow tables like `assert_same_rows`, also checking column names."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_columns = [
        column for column in actual.schema if not pa.types.is_nested(column.type)
    ]
    sortable_columns.sort(key=lambda column: pa.types.is_floating(column.type))
    sort_keys = [(column.name, "ascending") for column in sortable_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"column {name} differs"


def connect_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def make_point(
    ts: datetime, value: float, field: str = "pulls", **tags: str | None
) -> tuple:
    """Build a point tuple without `seq`, overriding the default series key with `tags`."""
    series = {**dict.fromkeys(SERIES), "measurement": "usage", "host": "h", **tags}
    return *series.values(), field, float(value), ts


def make_point_log(spark: SparkSession, points: Iterable[tuple]) -> DataFrame:
    """Build a point log, assigning sequence numbers in input order."""
    return table(spark, POINTS, [(*row, seq) for seq, row in enumerate(points, 1)])


def make_payload(ts: datetime, **fields: object) -> str:
    """Serialize fields and a timestamp as a JSON message payload."""
    return json.dumps({**fields, "ts": f"{ts.isoformat()}Z"})


def make_feed(
    spark: SparkSession, messages: Iterable[tuple], first_seq: int = 1
) -> DataFrame:
    """Build a feed from (topic, payload) pairs, assigning sequence numbers in input order."""
    return table(
        spark,
        MESSAGES,
        [(seq, *row, MONDAY) for seq, row in enumerate(messages, first_seq)],
    )


def evaluate(
    spark: SparkSession, column_fn: Callable, values: Iterable, data_type="string"
) -> list:
    """Apply a column function to the values and return the results in input order."""
    df = table(spark, f"position int, given {data_type}", enumerate(values))
    return [
        result for _, result in collect_rows(df.select("position", column_fn(df.given)))
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string, without executing it."""
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(collected_df: DataFrame) -> int:
    """Return the number of rows read by the file scans of an already collected DataFrame."""

    def count_scanned_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return count_scanned_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_scanned_rows(node.plan())
        return sum(
            count_scanned_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return count_scanned_rows(collected_df._jdf.queryExecution().executedPlan())


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value
