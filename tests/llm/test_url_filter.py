"""Tests for URL rules and the URL classifier on held-out labels. All URLs are synthetic."""

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import physical_plan, collect_rows, table
from uptake.llm import queries, url_filter
from uptake.llm.queries import URL_RULES


@pytest.fixture(scope="module")
def weights(spark):
    return url_filter.train(url_filter.load_seed_labels(spark))


def make_pages(spark, rows):
    return with_conflicting_columns(table(spark, "page_id long, url string", rows))


def test_parses_urls_and_applies_rules(spark, weights):
    cases = {
        "https://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "a://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://casino-bonus.com/EN/": ("casino-bonus.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "a://net/fr/\n://b": ("net", "/fr/\n://b", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://b.net/es/"
        + "é" * 100_000: ("b.net", "/es/" + "é" * 100_000, "net/es/", "block"),
        **dict.fromkeys([None, "", "example.com/en/"], ("", "", None, "allow")),
    }
    verdicts_df = url_filter.judge(
        make_pages(spark, enumerate(cases)), URL_RULES, weights
    )
    assert [row[1:5] for row in collect_rows(verdicts_df)] == list(cases.values())


def test_classifies_unseen_hosts(spark, weights):
    hosts = dict.fromkeys(
        ["mega-casino", "buy-pills", "tracking-ads", "adult-shop"], "block"
    )
    hosts |= dict.fromkeys(
        ["village-library", "science-news", "music-school", "atlas"], "allow"
    )
    rows = [(None, f"https://{host}.example.org/en/7") for host in hosts] * 2
    verdicts_df = url_filter.judge(make_pages(spark, rows), [], weights)
    expected = [(f"{host}.example.org", verdict) for host, verdict in hosts.items()]
    assert collect_rows(verdicts_df, "host", "verdict") == sorted(expected * 2)


def test_untrained_model_blocks_no_urls(spark):
    untrained_weights = url_filter.train(
        table(spark, "url string, blocked int", [("a://casino", None)])
    )
    verdicts_df = url_filter.judge(
        make_pages(spark, [(1, "a://casino")]), [], untrained_weights
    )
    assert collect_rows(verdicts_df, "verdict") == [("allow",)]
    assert (
        url_filter.judge(make_pages(spark, []), URL_RULES, untrained_weights).collect()
        == []
    )


def test_classifies_sample_pages_in_one_stage_without_python_udfs(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    plan = physical_plan(verdicts_df)
    assert not any(
        keyword in plan for keyword in ("Exchange", "Python", "Arrow", "html")
    )
    assert collect_rows(verdicts_df.where("rule IS NULL").select("verdict").distinct())[
        0
    ] == ("allow",)
