"""Parse and search the popularity ranking in an HTML page.

Spark's XPath functions reject HTML, so pages are parsed with the standard library's parser.
"""

from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    get,
    lit,
    regexp_like,
    try_reflect,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

# CSS class and heading that identify the ranking table, and the (tag, class) of its cells.
TABLE_CLASS = "News"
HEADING = "Page Hit Ranking"
RANK_CELL = ("th", "phr1")
NAME_CELL = ("td", "phr2")
HITS_CELL = ("td", "phr3")

ENTRIES = pa.list_(
    pa.struct({"name": pa.string(), "rank": pa.int64(), "hits": pa.int64()})
)


def parse_ranking_entries(page: Column) -> Column:
    """Parse a page's ranking into an array of (name, rank, hits) structs, in page order.

    A missing or non-numeric rank or hits cell becomes null.
    """

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(map(read_entries, pages.to_pylist()), ENTRIES)

    return arrow_udf(parse_pages, from_arrow_type(ENTRIES))(page)


def name_regex(pattern: Column) -> Column:
    """Return a case-insensitive regex, or null (matching nothing) if the pattern is invalid."""
    regex = concat(lit("(?iu)"), pattern)
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), regex)
    return when(compiled.isNotNull(), regex)


def first_matching_entry(entries: Column, regex: Column) -> Column:
    """Return the first entry whose name contains a match for a regex from `name_regex`."""
    return get(F.filter(entries, lambda entry: regexp_like(entry["name"], regex)), 0)


def read_entries(page: str | None) -> list[tuple[str, int | None, int | None]]:
    """Parse one page's ranking rows that have a name link, skipping unrelated nested tables."""
    parser = _TableRowParser()
    parser.feed(page or "")
    parser.close()
    ranking_tables = {row.table for row in parser.rows if row.heads_ranking()}
    return [
        (name, row.number(RANK_CELL), row.number(HITS_CELL))
        for row in parser.rows
        if row.table in ranking_tables and (name := row.name()) is not None
    ]


@dataclass
class _Cell:
    """A table cell: its tag and class, full text, text before any child, and first link's text."""

    kind: tuple[str, str | None]
    text: str = ""
    lead: str | None = None
    link: str | None = None
    in_link: bool = False


@dataclass
class _Row:
    """A table row: its cells, and the source position and CSS class of its parent table."""

    table: tuple[tuple[int, int], str | None]
    cells: list[_Cell] = field(default_factory=list)
    open_cell: _Cell | None = None

    def heads_ranking(self) -> bool:
        headers = (cell.text for cell in self.cells if cell.kind[0] == "th")
        return self.table[1] == TABLE_CLASS and HEADING in headers

    def name(self) -> str | None:
        links = (cell.link for cell in self.cells if cell.kind == NAME_CELL)
        return next((link for link in links if link is not None), None)

    def number(self, kind: tuple[str, str]) -> int | None:
        cell = next((cell for cell in self.cells if cell.kind == kind), _Cell(kind))
        text = (cell.text if cell.lead is None else cell.lead).strip()
        return (
            int(text) if text.isascii() and text.isdigit() and len(text) <= 18 else None
        )


class _TableRowParser(HTMLParser):
    """Collects the rows of all tables. `current` is a stack of each open table's current row."""

    def __init__(self) -> None:
        super().__init__()
        self.rows: list[_Row] = []
        self.current = [_Row(((0, 0), None))]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        row = self.current[-1]
        css_class = dict(reversed(attrs)).get("class")
        if (cell := row.open_cell) and cell.lead is None:
            cell.lead = cell.text
        if tag == "table":
            self.current.append(_Row((self.getpos(), css_class)))
        elif tag == "tr":
            self.current[-1] = _Row(row.table)
            self.rows.append(self.current[-1])
        elif tag in ("td", "th"):
            row.open_cell = _Cell((tag, css_class))
            row.cells.append(row.open_cell)
        elif tag == "a" and cell:
            cell.in_link, cell.link = cell.link is None, cell.link or ""

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        row = self.current[-1]
        if tag == "table" and len(self.current) > 1:
            self.current.pop()
        elif tag == "tr":
            self.current[-1] = _Row(row.table)
        elif tag in ("td", "th"):
            row.open_cell = None
        elif tag == "a" and row.open_cell:
            row.open_cell.in_link = False

    def handle_data(self, data: str) -> None:
        if cell := self.current[-1].open_cell:
            cell.text += data
            if cell.in_link:
                cell.link += data
