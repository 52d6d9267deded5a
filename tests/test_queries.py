"""Tests that each catalog query matches its reference SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_table, connect_tables, physical_plan
from uptake.queries.catalog import all_queries
from uptake.queries.statements import load_statements

QUERIES = all_queries()
STATEMENTS = load_statements()


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, spark, data_dir, tmp_path_factory):
    """Return the input directory for either the sample tables or the edge-case tables."""
    if request.param == "sample":
        return data_dir
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, tables):
    """Yield a (plan, rows) future per selected query, run concurrently to keep the cores busy."""

    def run_query(name):
        result_df = QUERIES[name](spark, tables)
        return physical_plan(result_df), result_df.toArrow()

    selected_tests = (
        item for item in request.session.items if "outcomes" in item.fixturenames
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & STATEMENTS.keys()))
def test_query_matches_reference_sql(outcomes, tables, name):
    expected = connect_tables(tables).sql(STATEMENTS[name]).to_arrow_table()
    plan, actual = outcomes[name].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
    for disallowed_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert disallowed_operator not in plan


def test_read_series_pushes_down_predicates(spark, data_dir):
    pushed_filters = physical_plan(QUERIES["read_series"](spark, data_dir)).partition(
        "PushedFilters"
    )[2]
    for condition in (
        "EqualTo(field,pulls)",
        "EqualTo(platform,dockerhub)",
        "LessThan(ts,",
    ):
        assert condition in pushed_filters


def test_collection_gaps_prunes_field_and_value_columns(spark, data_dir):
    read_schema = physical_plan(QUERIES["collection_gaps"](spark, data_dir)).partition(
        "ReadSchema"
    )[2]
    assert "value" not in read_schema and "field" not in read_schema


def test_top_k_applies_partial_limit_before_shuffle(spark, data_dir):
    assert "10, Partial" in physical_plan(QUERIES["top_k"](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("latest_week", "GreaterThan(weeknum,"),
        ("filter_topics", "StringStartsWith(topic,stats/"),
    ],
)
def test_predicate_is_pushed_down_to_scan(spark, data_dir, name, condition):
    assert (
        condition
        in physical_plan(QUERIES[name](spark, data_dir)).partition("PushedFilters")[2]
    )
