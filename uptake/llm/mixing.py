"""Sample a corpus to target weights over a hierarchy of domains, languages and sources.

The token budget is allocated top-down in proportion to the weights. A node that cannot fill its
allocation is capped at its capacity, and the shortfall is redistributed to its siblings. Only if
they are also exhausted does it go to the parent's siblings. Each leaf then contributes full epochs
of its documents, plus a partial epoch taken in a seeded random order. Only token counts are
shuffled, and no leaf requires a full sort.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    conv,
    create_map,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    left,
    lit,
    log2,
    md5,
    struct,
    when,
)

from uptake.llm.arrays import SPLIT_AT_WHITE_SPACE, split_words, iter_text_groups
from uptake.llm.corpus import stored, text_bytes
from uptake.operators.distribution import null_safe_join, join_lookup

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"
DRAW_BITS = 60


@dataclass(frozen=True)
class Recipe:
    """Configuration for the target data mixture.

    `domains` maps each source to its domain. `weights` holds relative weights among siblings for
    any of the LEVELS. Unlisted and null names default to weight 1, and names with weight 0 are
    never sampled. The budget is `tokens` if set, otherwise the fraction `share` of the corpus.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if unknown := sorted(self.weights.keys() - set(LEVELS)):
            raise ValueError(f"weights are given for {LEVELS}, not for {unknown}")
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if min([*weights, self.tokens or 0, self.share, self.max_epochs]) < 0:
            raise ValueError("weights, budget and epochs cannot be negative")


def count_words(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, as a cheap approximation of the token count."""

    @arrow_udf("long")
    def count_words_udf(texts: pa.Array) -> pa.Array:
        counts = np.empty(len(texts), np.int64)
        for rows, group in iter_text_groups(texts):
            counts[rows] = np.diff(split_words(group, SPLIT_AT_WHITE_SPACE).offsets)
        return pa.array(counts)

    return count_words_udf(text)


def select(
    documents: DataFrame, recipe: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Return `doc_id`, the LEVELS, `n_tokens`, `leaf_budget` and `n_epochs` for each input row.

    `n_epochs` is the number of times the row appears in the mixture, which may be 0. A leaf exceeds
    its budget by less than one document. `token_count` gives the number of tokens in a row and
    defaults to the word count of its full text.

    A null text has no tokens, and a null language or source forms its own node. Rows with the same
    id in a leaf are sampled together; rows with a null id are keyed by a hash of their text. The
    result is independent of row order and partitioning. Other columns are ignored.
    """
    counts_df = _materialize_token_counts(documents, recipe, token_count)
    return _with_epochs(
        counts_df, _build_sampling_plan(counts_df, recipe), recipe
    ).select(
        "doc_id", "leaf.*", "n_tokens", col("budget").alias("leaf_budget"), "n_epochs"
    )


def mix(
    documents: DataFrame, recipe: Recipe, token_count: Column | None = None
) -> DataFrame:
    """Repeat each row `n_epochs` times (see `select`), keeping all columns regardless of name."""
    plan = _build_sampling_plan(
        _materialize_token_counts(documents, recipe, token_count), recipe
    )
    keyed_df = documents.select(
        _leaf_key(recipe), _document_key(), struct("*").alias("row")
    )
    copies = array_repeat("row", col("n_epochs"))
    return _with_epochs(keyed_df, plan, recipe).select(inline(copies))


def allocate_leaf_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a per-leaf `budget` column to a DataFrame with the LEVELS and `tokens` columns.

    Uses weighted water-filling: each sibling gets min(capacity, weight * scale), with the scale
    chosen so that the allocations sum to the parent's budget. With siblings sorted by capacity /
    weight, the scale is the maximum ratio of remaining budget to remaining weight, computed at each
    sibling assuming that all preceding ones are at capacity.
    """
    weights = {
        n: _map_values(n, recipe.weights.get(n, {}), 1.0).cast("double") for n in LEVELS
    }
    eligible_leaves = leaves.where(
        reduce(and_, (weight > 0 for weight in weights.values()))
    )
    total_budget = recipe.tokens
    if total_budget is None:
        total_budget = (leaves.agg(F.sum("tokens")).first()[0] or 0) * recipe.share
    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_cols, capacity, weight = LEVELS[:depth], col("capacity"), weights[level]
        nodes = eligible_leaves.groupBy(*parent_cols, level).agg(
            F.sum("tokens").alias("capacity")
        )
        nodes = nodes.withColumn("capacity", capacity * recipe.max_epochs)
        if budgets is None:
            nodes = nodes.withColumn("budget", lit(float(total_budget)))
        else:
            nodes = null_safe_join(nodes, budgets, parent_cols)
        window = Window.partitionBy("budget", *parent_cols).orderBy(
            capacity / weight, level
        )
        preceding_capacity = F.sum(capacity).over(window) - capacity
        remaining_weight = F.sum(weight).over(
            window.orderBy(desc(capacity / weight), desc(level))
        )
        scale = F.max("ratio").over(Window.partitionBy("budget", *parent_cols))
        budgets = nodes.withColumn(
            "ratio", (col("budget") - preceding_capacity) / remaining_weight
        ).select(*parent_cols, level, least(capacity, weight * scale).alias("budget"))
    integer_budget = coalesce(floor(F.round("budget", 3)), lit(0))
    return null_safe_join(leaves, budgets, LEVELS, "left").withColumn(
        "budget", integer_budget
    )


def _materialize_token_counts(
    documents: DataFrame, recipe: Recipe, token_count: Column | None
) -> DataFrame:
    count = (
        count_words(text_bytes())
        if token_count is None
        else greatest(token_count, lit(0))
    )
    columns = _leaf_key(recipe), _document_key(), count.cast("long").alias("n_tokens")
    return stored(documents.select("doc_id", *columns), "token-counts")


def _build_sampling_plan(counts_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute the `budget`, `full_epochs` and partial-epoch cutoff (`last_draw`) for each `leaf`.

    The sampling keys of a leaf with n rows are split into about sqrt(n) ranges. Token totals per
    range identify the range that contains the cutoff, so only that range needs sorting.
    """
    aggregates = F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")
    leaves = stored(
        counts_df.groupBy("leaf").agg(*aggregates).select("*", "leaf.*"), "leaves"
    )
    tokens_per_epoch = greatest("tokens", lit(1))
    budgets = allocate_leaf_budgets(leaves, recipe).select(
        "leaf",
        "budget",
        floor(col("budget") / tokens_per_epoch).cast("int").alias("full_epochs"),
        (col("budget") % tokens_per_epoch).alias("wanted"),
        (DRAW_BITS - ceil(log2("rows") / 2)).cast("int").alias("shift"),
    )
    budgets = stored(budgets, "budgets")
    keyed_df = join_lookup(
        counts_df, budgets.where("wanted > 0"), "leaf", "identity", "inner"
    )
    keyed_df = keyed_df.withColumn("draw", _sampling_key(recipe))
    keyed_df = keyed_df.withColumn(
        "range", struct("leaf", expr("draw >> shift").alias("number"))
    )

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy("leaf", "wanted", order_col).agg(
            F.sum("n_tokens").alias("own")
        )
        preceding_tokens = F.sum("own").over(
            Window.partitionBy("leaf").orderBy(order_col)
        ) - col("own")
        remaining_df = totals.withColumn("wanted", col("wanted") - preceding_tokens)
        return remaining_df.where("wanted > 0 AND wanted <= own")

    cutoff_ranges = stored(
        find_cutoff(keyed_df, "range").select("range", "wanted"), "last-ranges"
    )
    boundary_df = join_lookup(
        keyed_df.drop("wanted"), cutoff_ranges, "range", "identity", "inner"
    )
    cutoff_keys = find_cutoff(boundary_df, "draw").selectExpr(
        "leaf", "draw AS last_draw"
    )
    return stored(
        budgets.join(cutoff_keys, "leaf", "left").drop("wanted", "shift"), "mixture"
    )


def _with_epochs(df: DataFrame, plan: DataFrame, recipe: Recipe) -> DataFrame:
    in_partial_epoch = when(_sampling_key(recipe) <= col("last_draw"), 1).otherwise(0)
    joined_df = join_lookup(df, plan, "leaf", "identity")
    return joined_df.withColumn("n_epochs", col("full_epochs") + in_partial_epoch)


def _sampling_key(recipe: Recipe) -> Column:
    """Return the seeded pseudorandom sort key that orders rows in a leaf's partial epoch."""
    digest = md5(concat_ws(":", lit(recipe.seed), "full_epochs", "identity"))
    return conv(left(digest, lit(DRAW_BITS // 4)), 16, 10).cast("long")


def _leaf_key(recipe: Recipe) -> Column:
    domain = _map_values("source", recipe.domains, OTHER_DOMAIN).alias("domain")
    level_cols = (col(level).cast("string").alias(level) for level in LEVELS[1:])
    return struct(domain, *level_cols).alias("leaf")


def _document_key() -> Column:
    return coalesce(col("doc_id").cast("string"), md5(text_bytes())).alias("identity")


def _map_values(column: str, mapping: Mapping[str, object], default: object) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(lookup_map[col(column).cast("string")], lit(default))
