"""Apply NumPy fit functions to each series' daily history through an Arrow UDF.

A history has one value per day, so its size is bounded by the date range regardless of data volume.
Within each batch, histories of equal length are stacked into a matrix and fitted together.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size, struct, unix_date
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from uptake.operators.distribution import collect_sorted
from uptake.schemas import field_key

FitFunction = Callable[[np.ndarray, np.ndarray], Sequence]


def fit_histories(
    daily: DataFrame,
    value_column: str,
    min_days: int,
    fit_fn: FitFunction,
    result_type: str,
) -> DataFrame:
    """Return the `fit` result and row count `n_days` for each field with at least `min_days` rows.

    `fit_fn` takes a matrix of days since the epoch and a matrix of values, with one series per row
    in chronological order. It must return one result per row.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def fit_batch(histories: pa.Array) -> pa.Array:
        lengths = histories.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        days, values = (column.to_numpy() for column in histories.flatten().flatten())
        results = [None] * len(histories)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            indices = offsets[rows, None] + np.arange(length)
            for row, result in zip(
                rows, fit_fn(days[indices], values[indices]), strict=True
            ):
                results[row] = result
        return pa.array(results, arrow_type)

    key = field_key(daily)
    return (
        collect_sorted(
            daily, key, struct(unix_date("day").alias("day"), value_column), "history"
        )
        .withColumn("n_days", size("history"))
        .where(col("n_days") >= min_days)
        .select(
            *key, "n_days", arrow_udf(fit_batch, result_type)("history").alias("fit")
        )
    )
