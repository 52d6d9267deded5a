"""Connected components of a graph given as an edge list."""

from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from uptake.llm.corpus import stored
from uptake.operators.distribution import join_lookup

EDGES_PER_TASK = 2_000_000


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each `node` to `root`, its component's smallest node, given edge columns `a` and `b`.

    Roots have no row of their own. In each iteration, a node's smallest neighbour becomes its
    parent, the edge to the parent is redirected to the grandparent, and every other edge is
    redirected to the parents of its endpoints (Liu and Tarjan, 2019). The edge count never grows,
    path lengths halve, and each iteration is materialized.
    """
    edges = stored(_orient_edges(edge_list).distinct(), "links")
    parallelism = edge_list.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(edges.count() / EDGES_PER_TASK))
    while True:
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        parents = stored(parents.coalesce(num_partitions), "parents")
        with_parents = join_lookup(edges, parents, "high", "low")
        with_parents = join_lookup(
            with_parents, parents.toDF("low", "next"), "low", "high"
        )
        observation = Observation()
        num_changed = count_if((col("low") != col("parent")) | col("next").isNotNull())
        updated_edges = with_parents.observe(
            observation, num_changed.alias("moves")
        ).select(
            when(col("low") == col("parent"), col("high"))
            .otherwise(col("parent"))
            .alias("a"),
            coalesce("next", "low").alias("b"),
        )
        edges = stored(_orient_edges(updated_edges), "links").distinct()
        if not observation.get["moves"]:
            return parents.toDF("node", "root")
        edges = edges.coalesce(num_partitions)


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
