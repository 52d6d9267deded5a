"""Tests for source mixing, using hand-computed budgets and a full sort of each leaf."""

import hashlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import make_documents, generate_text
from tests.support import sort_rows, collect_rows, table
from uptake.llm import mixing, queries
from uptake.llm.mixing import Recipe


def test_budget_shortfall_is_redistributed_to_sibling_nodes_first(spark):
    leaves = [
        ("books", "en", "scarce", 5),
        ("books", "en", "plenty", 1000),
        ("books", "de", "scarce", 10),
        ("web", "en", "a", 1000),
        ("web", None, "a", 1000),
        ("web", "en", "banned", 1000),
        ("tiny", "en", "b", 20),
    ]
    weights = {"domain": {"web": 2}, "lang": {"en": 3}, "source": {"banned": 0}}
    recipe = Recipe(weights=weights, tokens=640, max_epochs=2)
    schema = "domain string, lang string, source string, tokens long"
    budgets = collect_rows(
        mixing.allocate_leaf_budgets(table(spark, schema, leaves), recipe)
    )
    # "tiny" can supply only 40 of its 160 tokens, leaving 200 for "books" and 400 for "web".
    expected = [10, 170, 20, 300, 100, 0, 40]
    assert budgets == sort_rows(
        (*leaf, budget) for leaf, budget in zip(leaves, expected)
    )


def assert_prefixes(selection, seed):
    """Assert each leaf fills its budget with full epochs plus the shortest hash-ordered prefix."""
    rows_by_leaf = defaultdict(list)
    for row in selection:
        rows_by_leaf[row.lang, row.source, row.leaf_budget].append(row)
    for (*_, budget), rows in rows_by_leaf.items():
        full_epochs, remaining_tokens = divmod(
            budget, sum(row.n_tokens for row in rows) or 1
        )
        rows.sort(
            key=lambda row: hashlib.md5(
                f"{seed}:{full_epochs}:{row.doc_id}".encode()
            ).digest()
        )
        for row in rows:
            assert row.n_epochs == full_epochs + (remaining_tokens > 0)
            remaining_tokens -= row.n_tokens


def test_downsamples_large_source_and_upsamples_small_source(spark):
    rows = [
        (n, generate_text(n, n % 30), "en", "hot" if n % 10 else "scarce")
        for n in range(2000)
    ]
    recipe = Recipe(share=0.3, max_epochs=3, seed=5)
    selection = mixing.select(make_documents(spark, rows), recipe).collect()
    assert_prefixes(selection, recipe.seed)
    assert {(row.source, row.n_epochs) for row in selection} == {
        ("hot", 0),
        ("hot", 1),
        ("scarce", 2),
        ("scarce", 3),
    }


def test_edge_case_rows_appear_once_per_selected_epoch(spark):
    rows = [
        (None, "a b"),
        (1, None, "en"),
        (2, "", None, "x"),
        (3, generate_text(3, 30_000), "de", "x"),
    ]
    documents = make_documents(spark, [*rows, *[(4, "c\td  e", "fr")] * 2])
    recipe = Recipe(share=2, max_epochs=2)
    assert collect_rows(
        mixing.select(documents, recipe), "doc_id", "n_tokens", "n_epochs"
    ) == [(None, 2, 2), (1, 0, 0), (2, 0, 0), (3, 30_000, 2), (4, 3, 2), (4, 3, 2)]
    mixed = mixing.mix(documents, recipe)
    assert mixed.columns == documents.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {None: 2, 3: 2, 4: 4}


def test_empty_input_returns_no_rows(spark):
    assert mixing.select(make_documents(spark, []), Recipe(tokens=10)).collect() == []


@pytest.mark.parametrize("weights", [{"lang": {"en": -1}}, {"language": {}}])
def test_recipe_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Recipe(weights=weights)


def test_selection_meets_budgets_on_sample_documents(spark, data_dir):
    selection = queries.source_mixture(spark, data_dir).collect()
    assert_prefixes(selection, queries.RECIPE.seed)
    budgets = {(row.lang, row.source): row.leaf_budget for row in selection}
    target_tokens = queries.RECIPE.share * sum(row.n_tokens for row in selection)
    assert target_tokens - len(budgets) <= sum(budgets.values()) <= target_tokens
