"""Group a project's name variants and former names using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lower,
    posexplode,
    when,
)

from uptake.operators.distribution import join_lookup, materialize


def link_names(org_map: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each name with its group's lexicographically smallest name and the group size.

    Two names are linked if they share an `org_map` row, in either direction, or differ only in
    case. Each group is a connected component of the resulting graph.
    """
    names = (
        org_map.select(explode(array("org", "project")).alias("name"))
        .union(targets.select("org"))
        .dropna()
        .distinct()
        .withColumn("node", lower("name"))
    )
    roots = connected_components(org_map.select(lower("org"), lower("project")))
    grouped_names = names.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    grouped_names = materialize(grouped_names.select("name", "root"), "grouped-names")
    groups = grouped_names.groupBy("root").agg(
        F.min("name").alias("group_name"), count("*").alias("n_names")
    )
    return join_lookup(grouped_names, groups, "root", "name").drop("root")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its component's `root` (minimum node).

    Roots have no row of their own. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths halve with each
    iteration and the edge count never grows. Neighbours are only aggregated to their minimum, which
    is joined back with a skew-aware lookup, so no neighbourhood is collected in a single task.
    """
    edges = materialize(_orient_edges(edge_list.toDF("node", "root")), "links")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges), "links")
        edges = materialize(_small_star(edges), "links")
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from the larger node to the smaller, dropping self-loops and duplicates."""
    return (
        edges.where(col("node") != col("root"))
        .select(
            greatest("node", "root").alias("node"), least("node", "root").alias("root")
        )
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, min_by_root, "root", "node").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        join_lookup(edges, _min_neighbours(edges), "node", "root")
        .select(source_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node points to one root and no root has an outgoing edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "name"))
    degrees = endpoints.groupBy("name").agg(
        F.min("end").alias("end"), count("*").alias("n_links")
    )
    return degrees.where((col("end") == 0) & (col("n_links") > 1)).isEmpty()
