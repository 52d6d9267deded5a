"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from uptake.queries import (
    aggregates,
    collection,
    feed,
    insights,
    store,
    streams,
    transforms,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take (spark, data_dir), keyed by name."""
    return {
        name: function
        for module in (
            usage,
            collection,
            feed,
            store,
            aggregates,
            transforms,
            insights,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }
