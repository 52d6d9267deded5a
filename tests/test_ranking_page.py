"""Tests for parsing ranking pages. All HTML is synthetic."""

import html

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import MONDAY, physical_plan, collect_rows, table
from uptake import schemas
from uptake.functions import ranking_page
from uptake.functions.ranking_page import read_entries
from uptake.operators import collectors

HEADING = '<tr><th colspan="3">Page Hit Ranking</th></tr>'


def make_html_row(name, rank=1, hits=5):
    return (
        f'<tr><th class="phr1">{rank}</th><td class="phr2"><a href="x">{name}</a></td>'
        f'<td class="phr3">{hits}</td></tr>'
    )


def make_ranking_table(*rows, opening='<table class="News">', heading=HEADING):
    return f"{opening}{heading}{''.join(rows)}</table>"


def names(page):
    return [name for name, _, _ in read_entries(page)]


@pytest.mark.parametrize(
    "decoy",
    [
        make_ranking_table(make_html_row("x"), opening='<table class="News Old">'),
        make_ranking_table(make_html_row("x"), opening='<table class="news">'),
        make_ranking_table(make_html_row("x"), opening='<table data-class="News">'),
        make_ranking_table(
            make_html_row("x"), opening="""<table title=' class="News"'>"""
        ),
        make_ranking_table(
            make_html_row("x"), heading="<tr><th>Page Hit Ranking 2023</th></tr>"
        ),
        make_ranking_table(
            make_html_row("x"), heading="<tr><th>Page Hit Ranking<b> 2023</b></th></tr>"
        ),
        make_ranking_table(
            make_html_row("x"), heading="<tr><td>Page Hit Ranking</td></tr>"
        ),
        make_ranking_table(
            make_html_row("x"), heading=f"<tr><td><table>{HEADING}</table></td></tr>"
        ),
        f"<!-- {make_ranking_table(make_html_row('x'))} -->",
        f"<script>write('{make_ranking_table(make_html_row('x'))}')</script>",
        f"</table>{make_html_row('x')}",
    ],
)
def test_non_ranking_markup_is_ignored(decoy):
    assert names(decoy + make_ranking_table(make_html_row("real"))) == ["real"]


@pytest.mark.parametrize(
    "opening",
    [
        "<TABLE CLASS=News>",
        "<table\nclass = 'News'>",
        '<table title="a>b" class="News">',
    ],
)
def test_table_tag_syntax_variants_are_recognized(opening):
    assert names(make_ranking_table(make_html_row("a"), opening=opening)) == ["a"]


def test_nested_rows_are_scoped_to_innermost_table():
    nested_non_ranking = f"<tr><td><table>{make_html_row('inner')}</table></td></tr>"
    nested_ranking = f"<tr><td>{make_ranking_table(make_html_row('b'))}</td></tr>"
    assert names(
        make_ranking_table(
            make_html_row("a"), nested_non_ranking, nested_ranking, make_html_row("c")
        )
    ) == ["a", "b", "c"]


def test_row_parsing_resumes_after_nested_table():
    page = make_ranking_table(
        make_html_row("a", rank=f"7<table>{make_html_row('inner', 8, 9)}</table>")
    )
    assert list(read_entries(page)) == [("a", 7, 5)]


@pytest.mark.parametrize(
    ("cell", "number"),
    [
        (" 750\n", 750),
        ("21<img>9", 21),
        ("1,200", None),
        ("<b>3</b>", None),
        ("9" * 19, None),
    ],
)
def test_numeric_cells_must_be_plain_integers(cell, number):
    assert list(read_entries(make_ranking_table(make_html_row("a", hits=cell)))) == [
        ("a", 1, number)
    ]


def test_truncated_page_yields_partial_results():
    page = make_ranking_table(make_html_row("a"), make_html_row("b", 2))
    assert list(read_entries(page[: page.rindex("<td")])) == [
        ("a", 1, 5),
        ("b", 2, None),
    ]
    assert names(None) == names("") == []


@given(st.lists(st.tuples(st.text(), st.integers(0, 10**17), st.integers(0, 10**17))))
def test_arbitrary_entries_round_trip_through_html(entries):
    page = make_ranking_table(
        *(make_html_row(html.escape(name), rank, hits) for name, rank, hits in entries)
    )
    assert list(read_entries(f"<table><tr><td>{page}</td></tr></table>")) == entries


def test_heading_entities_and_unbalanced_quotes_do_not_drop_rows():
    malformed_row = make_html_row("b").replace('href="x"', "href=o'neil")
    heading = "<tr><th>Page&#32;Hit <i>Ranking</i></th></tr>"
    assert names(
        make_ranking_table(
            make_html_row("a"), malformed_row, make_html_row("c"), heading=heading
        )
    ) == ["a", "b", "c"]


def extract_from_page(spark, page, patterns):
    targets = [
        (n, "distrowatch", "org", None, pattern) for n, pattern in enumerate(patterns)
    ]
    snapshots = [(n, n, MONDAY, 200, page, None) for n in range(len(patterns))]
    return collectors.extract_outcomes(
        table(spark, schemas.SNAPSHOTS, snapshots),
        table(spark, schemas.TARGETS, targets),
    )


def test_patterns_use_perl_syntax_and_invalid_patterns_match_nothing(spark):
    valid_patterns = [
        r"^acme\z",
        r"\p{L}cme",
        "(?<n>acme)",
        r"\Qacme\E",
        "^(?i)acme",
        r"^(\w+\s?)+$",
    ]
    page = make_ranking_table(
        make_html_row("x" * 40 + "!", 1), make_html_row("Acme", 2)
    )
    outcomes_df = extract_from_page(spark, page, [*valid_patterns, "(", "[a", "*acme"])
    actual = collect_rows(
        outcomes_df.selectExpr("target_id", "counters['rank']", "reason")
    )
    assert [row[1:] for row in actual] == [(2, None)] * len(valid_patterns) + [
        (None, "not_found")
    ] * 3


def test_page_is_parsed_once_without_python_udf_on_snapshots(
    spark, monkeypatch, tmp_path
):
    def mock_read_entries(page):
        with (tmp_path / "calls").open("a") as call_log:
            call_log.write("x")
        return [("Acme", 1, 5)]

    monkeypatch.setattr(ranking_page, "read_entries", mock_read_entries)
    outcomes_df = extract_from_page(
        spark, make_ranking_table(make_html_row("Acme")), ["a", "c", "m", "e"]
    )
    assert collect_rows(outcomes_df, "reason") == [(None,)] * 4
    assert (tmp_path / "calls").read_text() == "x"
    assert "Python" not in physical_plan(outcomes_df)
