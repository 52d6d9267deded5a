"""Cluster systems by the shape of their weekly usage curves with k-means.

Random initialisation would make the result depend on how the rows are partitioned. Instead, Spark
first aggregates the curves into a coarse grid. The grid has a fixed size, so many initialisations
can be tried on it, and the best is then refined on the full data until the centroids converge.
Sums are exact, so the same input always produces the same clusters.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    floor,
    from_json,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from uptake.operators.usage import latest_weeks, weekly_system_hits

WEEKS = 26

# A curve's grid cell is its quantised mean over each segment of weeks: at most 4^6 cells.
GRID_SEGMENTS = 6
GRID_LEVELS = 4

NUM_INITIALIZATIONS = 16
MAX_ITERATIONS = 300

# Iteration stops once no centroid moves by more than this distance.
CONVERGENCE_TOLERANCE = 1e-3


def usage_curves(countme: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Build each system's `curve` of recent weekly hits, oldest first, scaled by `peak_hits`."""
    latest_week = countme.agg(F.max("weeknum")).scalar()
    weekly_hits = weekly_system_hits(latest_weeks(countme, weeks))
    hit_columns = [
        coalesce(F.max(when(col("age") == age, col("hits"))), lit(0))
        for age in reversed(range(weeks))
    ]
    return (
        weekly_hits.withColumn("age", latest_week - col("weeknum"))
        .groupBy("system")
        .agg(F.max("hits").alias("peak_hits"), array(*hit_columns).alias("curve"))
        .where(col("peak_hits") > 0)
        .withColumn("curve", transform("curve", lambda hits: hits / col("peak_hits")))
    )


def cluster_curves(
    curves: DataFrame, k: int = 4
) -> tuple[DataFrame, list[list[float]]]:
    """Return the curves with their `cluster` and `distance` to its centroid, and the centroids."""
    cells = _group_means(curves, _grid_cell())
    if not cells:
        return assign_clusters(curves, [[0.0]]), []
    cell_sizes, cell_means = (
        np.array(values) for values in zip(*cells.values(), strict=True)
    )
    centroids = _init_centroids(cell_means, cell_sizes, k)
    for _ in range(MAX_ITERATIONS):
        clusters = _group_means(curves, _nearest_centroid(centroids))
        means = [mean for _, mean in clusters.values()]
        outlier = _farthest_curve(curves, means) if len(means) < k else None
        if outlier:
            means.append(outlier)
        elif (
            len(means) == len(centroids)
            and _max_centroid_shift(centroids, means) <= CONVERGENCE_TOLERANCE
        ):
            clustered = curves.withColumn("cluster", _nearest_centroid(centroids))
            return (
                clustered.withColumn("distance", _distances(means)[col("cluster")]),
                means,
            )
        centroids = means
    raise RuntimeError(f"the clusters did not settle within {MAX_ITERATIONS} passes")


def assign_clusters(curves: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Assign each curve to the nearest of the given centroids, e.g. from an earlier fit."""
    return curves.withColumns(
        {
            "cluster": _nearest_centroid(centroids),
            "distance": array_min(_distances(centroids)),
        }
    )


def _distances(centroids: list[list[float]]) -> Column:
    def euclidean_distance(centroid: Column) -> Column:
        diffs = zip_with("curve", centroid, lambda x, y: x - y)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff, sqrt)

    return transform(
        from_json(lit(str(centroids)), "array<array<double>>"), euclidean_distance
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    indexed_distances = transform(
        _distances(centroids),
        lambda distance, index: struct(distance, index.alias("at")),
    )
    return array_min(indexed_distances)["at"]


def _grid_cell() -> Column:
    width = ceil(F.size("curve") / GRID_SEGMENTS).cast("int")

    def quantize_segment(segment: Column) -> Column:
        values = F.slice("curve", segment * width + 1, width)
        mean = try_divide(
            aggregate(values, lit(0.0), lambda acc, x: acc + x), F.size(values)
        )
        return least(greatest(floor(mean * GRID_LEVELS), lit(0)), lit(GRID_LEVELS - 1))

    levels = transform(sequence(lit(0), lit(GRID_SEGMENTS - 1)), quantize_segment)
    return aggregate(
        levels, lit(0).cast("bigint"), lambda acc, x: acc * GRID_LEVELS + x
    )


def _group_means(
    curves: DataFrame, group: Column
) -> dict[int, tuple[int, list[float]]]:
    """Collect the size and mean curve of a bounded number of groups, ordered by group ID."""
    exact_total = F.sum(col("level").cast("decimal(38,15)"))
    totals = (
        curves.withColumn("group", group)
        .select("group", posexplode("curve").alias("week", "level"))
        .groupBy("group", "week")
        .agg(count("*").alias("size"), exact_total.alias("total"))
    )
    groups = {}
    for group_id, _, size, total in sorted(totals.collect()):
        groups.setdefault(group_id, (size, []))[1].append(float(total / size))
    return groups


def _farthest_curve(
    curves: DataFrame, centroids: list[list[float]]
) -> list[float] | None:
    """Return the curve farthest from its nearest centroid, used to seed an empty cluster.

    Returns None if every curve coincides with a centroid.
    """
    candidates = assign_clusters(curves, centroids).where(col("distance") > 1e-12)
    return candidates.agg(F.max(struct("distance", "curve"))["curve"]).first()[0]


def _max_centroid_shift(
    previous: list[list[float]], current: list[list[float]]
) -> float:
    return np.linalg.norm(np.subtract(previous, current), axis=1).max()


def _init_centroids(
    cell_means: np.ndarray, cell_sizes: np.ndarray, k: int
) -> list[list[float]]:
    """Fit centroids to the grid cells with weighted k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, cell_means.shape[1]))
        weights = cell_sizes.astype(float)
        while len(centroids) < k and weights.any():
            centroids = np.vstack(
                [centroids, rng.choice(cell_means, p=weights / weights.sum())]
            )
            weights = cell_sizes * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_ITERATIONS):
            members = cell_sizes * (
                squared_distances(centroids).argmin(axis=1) == np.c_[: len(centroids)]
            )
            members = members[members.any(axis=1)]
            previous = centroids
            centroids = members @ cell_means / members.sum(axis=1, keepdims=True)
            if np.array_equal(previous, centroids):
                break
        return centroids

    runs = (run_kmeans() for _ in range(NUM_INITIALIZATIONS))
    return min(
        runs,
        key=lambda centroids: cell_sizes @ squared_distances(centroids).min(axis=1),
    ).tolist()
