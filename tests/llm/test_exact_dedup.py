"""Tests for streaming deduplication across restarts, crashes and hash collisions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm.support import make_documents, generate_text, run_reference_sql
from tests.support import assert_same_table, collect_rows
from uptake.llm import queries
from uptake.llm.exact_dedup import Deduplicator, drop_exact_duplicates


def test_recovers_state_after_crash_and_resolves_hash_collisions(
    spark, tmp_path, monkeypatch
):
    source_dir = str(tmp_path / "in [1] é")
    deduplicator = Deduplicator(
        spark, source_dir, tmp_path / "state", lambda text: F.hex(length(text))
    )

    def append_batch(*rows):
        make_documents(spark, rows).coalesce(1).write.parquet(source_dir, mode="append")

    def record_and_crash(*args, original_record=Deduplicator._record):
        original_record(*args)
        raise OSError("crash")

    append_batch((5, "abc"), (6, "xyz"), (7, "ABC"))
    deduplicator.catch_up()
    append_batch((1, "xyz"), (2, "abc"), (9, "abd"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="crash"):
        patch.setattr(Deduplicator, "_record", record_and_crash)
        deduplicator.catch_up()
    assert collect_rows(
        deduplicator.catch_up().decisions(), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (1, 6, 2, False),
        (2, 7, 3, False),
        (5, 7, 3, False),
        (6, 6, 2, True),
        (7, 7, 3, True),
        (9, 9, 1, True),
    ]
    assert set(collect_rows(deduplicator.ledger(), "first_id")) == {(5,)}


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 40_000)
    expected = [
        (2, ""),
        (4, "Été"),
        (5, "éTé"),
        (7, long_text),
        (8, f"{long_text}!"),
        (None, "x"),
        (8, "y"),
    ]
    duplicates = [
        (1, None),
        (3, "ÉTé"),
        (6, long_text.replace("a", "A")),
        (4, "Été"),
        (None, "y"),
    ]
    result = drop_exact_duplicates(make_documents(spark, expected + duplicates))
    assert collect_rows(result) == collect_rows(make_documents(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_documents(spark, data_dir):
    result = queries.exact_duplicates(spark, data_dir).toArrow()
    assert_same_table(result, run_reference_sql(data_dir, "exact_duplicates"))
