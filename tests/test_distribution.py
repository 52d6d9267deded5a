"""Tests that operators that split hot keys return the same rows as their naive equivalents."""

import random
from itertools import pairwise
from operator import add

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when

from tests.support import physical_plan, collect_rows, table
from uptake.operators import distribution
from uptake.operators.linking import connected_components, link_names


@pytest.fixture(scope="module")
def skewed(spark):
    """Build rows with highly skewed IDs, a third with one hot key and a third with a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 100)
    return spark.range(3000).select(
        F.pow("id", 4).cast("bigint").alias("id"), key.alias("key")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_above_broadcast_limit_matches_plain_join(spark, skewed, how):
    lookup_df = table(
        spark, "key bigint, name string", [(n, f"name {n}") for n in range(50)]
    )
    joined_df = distribution.join_lookup(
        skewed, lookup_df, "key", "id", how, broadcast_limit=0
    )
    assert "_share" in physical_plan(joined_df)
    assert collect_rows(joined_df) == collect_rows(skewed.join(lookup_df, "key", how))


def test_quantile_blocks_are_balanced_and_ordered_for_skewed_ids(skewed):
    blocked_df = distribution.with_quantile_blocks(skewed, "id", rows_per_block=100)
    block_stats = collect_rows(
        blocked_df.groupBy("block").agg(F.min("id"), F.max("id"), count("*"))
    )
    assert max(size for *_, size in block_stats) <= 200
    assert all(previous[2] < current[1] for previous, current in pairwise(block_stats))


@pytest.mark.parametrize(("aggregate", "combine"), [(F.sum, add), (F.max, greatest)])
def test_running_aggregates_match_window_across_blocks(skewed, aggregate, combine):
    df = distribution.with_quantile_blocks(skewed.dropna(), "id", 100).withColumn(
        "n", F.hash("id")
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_df = distribution.with_running_aggregate(
        df, "so_far", aggregate, combine, "n", "key", "id"
    )
    assert collect_rows(running_df, "id", "so_far") == collect_rows(
        df.select("id", aggregate("n").over(preceding_window))
    )


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(10_000), 600)
    chain_nodes = nodes[:200]
    star_nodes = nodes[200:400]
    other_nodes = nodes[400:]
    edges = [
        *pairwise(chain_nodes),
        *((star_nodes[0], node) for node in star_nodes),
        *((rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(130)),
    ]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_rows(connected_components(table(spark, "a int, b int", edges * 2)))
        == expected
    )


def test_links_names_across_case_variants_and_cycles(spark):
    links = [("b", "C"), ("c", "d"), ("d", "b"), ("x", "x")]
    linked_df = link_names(
        table(spark, "org string, project string", links),
        table(spark, "org string", zip(["D", "lone", "lone", None])),
    )
    assert collect_rows(linked_df) == [
        *((name, "C", 5) for name in "CDbcd"),
        ("lone", "lone", 1),
        ("x", "x", 1),
    ]
