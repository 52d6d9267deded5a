"""Tests for importing weekly hits from SQLite files."""

import sqlite3
import time
from contextlib import closing

import pytest

from tests.support import assert_same_rows, collect_rows
from uptake.operators.usage import latest_weeks
from uptake.sources.sqlite import read_sqlite

COLUMNS = "os_name TEXT, repo_tag TEXT, weeknum INTEGER, hits INTEGER"
ROWS = [
    ("\tÉ 系统\r\n", "epel-9", 1, 2**62),
    (None, None, None, None),
    *[("", " ", 2, 0)] * 2,
]


def create_database(path, rows=(), table_ddl=f"countme_totals ({COLUMNS})"):
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(f"CREATE TABLE {table_ddl}")
        for row in rows:
            connection.execute("INSERT INTO countme_totals VALUES (?, ?, ?, ?)", row)
    return str(path)


def test_sliced_read_returns_every_row_of_every_file_once(spark, tmp_path):
    bulk_rows = [("a", "b", 3, n) for n in range(2000)]
    without_rowid_ddl = f"countme_totals ({COLUMNS} PRIMARY KEY) WITHOUT ROWID"
    files = [
        create_database(tmp_path / "odd #1?.db", ROWS),
        create_database(tmp_path / "many.db", bulk_rows),
        create_database(tmp_path / "keyed.db", bulk_rows, without_rowid_ddl),
        create_database(tmp_path / "empty.db"),
    ]
    schema = "os_name string, repo_tag string, weeknum int, hits bigint, absent string"
    result = read_sqlite(spark, files, "countme_totals", schema, bytes_per_slice=3000)
    assert_same_rows(
        collect_rows(result), [(*row, None) for row in ROWS + bulk_rows + bulk_rows]
    )


def test_remote_file_is_read_in_multiple_partitions(spark, tmp_path):
    path = create_database(
        tmp_path / "remote.db", [("a", "b", 3, n) for n in range(2000)]
    )
    result = read_sqlite(
        spark, [f"viewfs://remote{path}"], "countme_totals", "hits long", (), 3000
    )
    hits, partition_ids = zip(
        *collect_rows(result.selectExpr("hits", "spark_partition_id()"))
    )
    assert hits == tuple(range(2000)) and len(set(partition_ids)) > 1
