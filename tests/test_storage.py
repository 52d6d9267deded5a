"""Tests for table and feed storage under failures, retries and concurrent writes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from types import SimpleNamespace

import pytest
from py4j.java_gateway import JavaMember
from pyspark.sql.functions import raise_error

from tests.support import (
    MONDAY,
    timestamp_at,
    make_feed,
    make_point_log,
    make_payload,
    make_point,
    collect_rows,
    rows_scanned,
    table,
)
from uptake.operators.series import current_points
from uptake.plans import ingest, maintenance
from uptake.plans.retention import TieredStore
from uptake.schemas import POINTS
from uptake.sources.feed import Feed, PublishError, from_kafka
from uptake.sources.filesystem import Folder, scratch_folder
from uptake.sources.keyed_tables import ROWS_PER_PAGE, KeyedTable, open_table
from uptake.sources.point_store import PointStore
from uptake.sources.tables import Batch, Table, WriteConflict

PARTITIONED_SCHEMA = "n int, part string"


@pytest.fixture
def pairs(spark):
    return lambda *rows: table(spark, PARTITIONED_SCHEMA, rows)


@pytest.fixture
def stored(spark, tmp_path, pairs):
    partitioned_table = Table(
        spark, tmp_path, PARTITIONED_SCHEMA, partition_by=["part"]
    )
    assert collect_rows(partitioned_table.read()) == []
    partitioned_table.append(pairs((1, "a"), (2, "b")))
    return partitioned_table


def test_failed_write_leaves_table_unchanged(stored):
    with pytest.raises(Exception, match="broken"):
        stored.replace(stored.read().withColumn("n", raise_error("broken").cast("int")))
    assert collect_rows(stored.read()) == [(1, "a"), (2, "b")]


def test_partition_overwrite_retains_old_files(stored, pairs, spark):
    stored.replace(pairs((3, "a")), stored.parts(["a"]))
    assert collect_rows(stored.read()) == [(2, "b"), (3, "a")]
    assert collect_rows(spark.read.parquet(*stored.retired())) == [(1,)]


def test_table_is_readable_as_plain_parquet(spark, stored, pairs, tmp_path):
    stored.append(pairs((4, "c")), Batch("s", 0))
    stored.replace(pairs((3, "a")), stored.parts(["a"]))
    assert collect_rows(spark.read.parquet(str(tmp_path)), "n", "part") == collect_rows(
        stored.read()
    )


def test_batch_append_is_idempotent_even_after_compaction(stored, pairs):
    for batch in [Batch("s", 0), Batch("s", 0), Batch("t", 0), Batch("s", 1)]:
        stored.append(pairs((9, "c")), batch)
    stored.compact()
    stored.append(pairs((9, "c")), Batch("s", 0))
    assert stored.read(["c"]).count() == 3


def test_append_writes_only_new_rows_and_skips_empty_batches(stored, pairs, tmp_path):
    for batch_id in range(500):
        (tmp_path / f"write={Batch('s', batch_id)}/written={batch_id}/part=a").mkdir(
            parents=True
        )
    existing_paths = set(tmp_path.rglob("*"))
    stored.append(pairs(), Batch("s", 500))
    assert set(tmp_path.rglob("*")) == existing_paths
    stored.append(pairs((9, "c")), Batch("s", 501))
    new_files = [
        path for path in set(tmp_path.rglob("*")) - existing_paths if path.is_file()
    ]
    assert sum(path.stat().st_size for path in new_files) < 1000


def test_concurrent_appends_lose_no_rows(spark, tmp_path, pairs):
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda n: Table(spark, tmp_path).append(pairs((n, "a"))), range(16)
            )
        )
    assert collect_rows(Table(spark, tmp_path).read(), "n") == list(zip(range(16)))


def test_overwrite_preserves_concurrent_appends_and_detects_write_conflicts(
    stored, pairs
):
    base_parts = stored.parts(["a"])
    stored.append(pairs((5, "a")))
    stored.replace(pairs((3, "a")), base_parts)
    with pytest.raises(WriteConflict):
        stored.replace(pairs((4, "a")), base_parts)
    assert collect_rows(stored.read(["a"])) == [(3, "a"), (5, "a")]


def test_interrupted_overwrite_exposes_no_duplicates(spark, stored, pairs, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(Table, "retire", lambda *_: None)
        stored.replace(pairs((3, "a")))
    assert collect_rows(stored.read()) == [(3, "a")]
    stored.replace(pairs((4, "b")))
    assert collect_rows(spark.read.parquet(stored.folder.path), "n") == [(4,)]


def test_tidy_compacts_small_files(spark, stored, pairs, tmp_path):
    stored.append(pairs((1, "a")))
    assert len(maintenance.tidy(spark, tmp_path)) == 2
    assert sorted(part.partition for part in stored.parts()) == ["a", "b"]
    assert collect_rows(stored.read()) == [(1, "a"), (1, "a"), (2, "b")]


def test_keyed_table_supports_upserts_deletes_and_compaction(spark, tmp_path, pairs):
    keyed_table = KeyedTable(spark, tmp_path, pairs().schema, ["part"])
    keyed_table.upsert(pairs((1, "a"), (2, "b"), (3, "c")))
    keyed_table.revise(
        pairs((1, "a"), (2, "b"), (3, "c")), pairs((None, "a"), (3, "c"))
    )
    assert collect_rows(keyed_table.read()) == [(None, "a"), (3, "c")]
    keyed_table.upsert(pairs((4, "c")))
    maintenance.tidy(spark, tmp_path)
    assert keyed_table.changes.read().count() == 2
    keyed_table.upsert(pairs((5, "c")))
    assert collect_rows(open_table(spark, tmp_path).read()) == [(None, "a"), (5, "c")]


@pytest.mark.parametrize("n_keys", [3000, 300_000])
def test_key_lookup_scans_few_pages_regardless_of_table_size(spark, tmp_path, n_keys):
    df = spark.range(n_keys, numPartitions=1).selectExpr(
        "int(id) AS n", "string(id) AS part"
    )
    keyed_table = KeyedTable(spark, tmp_path, df.schema, ["part"])
    keyed_table.upsert(df)
    result = keyed_table.find(df.where("n < 10").select("part"))
    assert sorted(row.n for row in result.collect()) == list(range(10))
    assert 0 < rows_scanned(result) <= 12 * ROWS_PER_PAGE


def messages(spark, *payloads):
    schema = "topic string, payload string, target_id bigint, snapshot_id bigint"
    return table(
        spark, schema, [("t", payload, 1, None) for payload in payloads]
    ).repartition(3)


def test_publish_is_idempotent_and_assigns_increasing_sequence_numbers(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    for payloads in ["aaab", "", "cd", "aaab"]:
        feed.publish(messages(spark, *payloads))
    seqs, payloads = zip(*collect_rows(feed.read(), "seq", "payload"), strict=True)
    assert len(set(seqs)) == 6
    assert (sorted(payloads[:4]), sorted(payloads[4:])) == (list("aaab"), list("cd"))


def test_incomplete_publish_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    feed = Feed(spark, tmp_path)
    original_read = Feed.read
    with monkeypatch.context() as patch, pytest.raises(PublishError):
        patch.setattr(
            Feed, "read", lambda *args: original_read(*args).where("payload <> 'b'")
        )
        feed.publish(messages(spark, "a", "b"))
    assert feed.read().isEmpty()


def test_kafka_records_convert_to_messages_in_offset_order(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = [
        (b"a", b"2", 3, 8, MONDAY),
        (b"a", b"1", 3, 7, MONDAY),
        (None, None, 0, 7, MONDAY),
    ]
    rows = collect_rows(from_kafka(table(spark, schema, records)))
    assert [row[1:3] for row in rows] == [("", None), ("a", "1"), ("a", "2")]


def test_directory_listing_makes_constant_number_of_py4j_calls(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, tmp_path)
    calls = []
    original_call = JavaMember.__call__
    monkeypatch.setattr(
        JavaMember, "__call__", lambda *args: calls.append(1) or original_call(*args)
    )

    def count_listing_calls(names):
        for name in names:
            (tmp_path / name).mkdir(exist_ok=True)
        calls.clear()
        assert folder.names() == folder.matching("*") == sorted(names)
        return len(calls)

    special_names = ["a,b", "é %41", "two\nlines"]
    assert (
        count_listing_calls([])
        <= count_listing_calls(special_names)
        == count_listing_calls([*special_names, *map(str, range(500))])
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=cluster_context), "work")


def test_time_range_read_prunes_day_partitions(spark, tmp_path):
    store = maintenance.load_points(
        make_point_log(spark, [make_point(timestamp_at(days=n), n) for n in range(5)]),
        tmp_path,
    )
    assert (
        len(store.covering(timestamp_at(days=1.5), timestamp_at(days=2.5)).inputFiles())
        == 2
    )


def test_compaction_preserves_current_points(spark, tmp_path):
    store = maintenance.load_points(
        make_point_log(
            spark, [make_point(MONDAY, 1), make_point(timestamp_at(days=1), 2)]
        ),
        tmp_path,
    )
    store.merge(make_point_log(spark, [make_point(MONDAY, 3)]))
    store.compact()
    assert collect_rows(store.read(), "value") == [(2,), (3,)]


@pytest.mark.parametrize("compacting", [False, True])
def test_latest_value_is_preserved_across_ingest_and_merge(spark, tmp_path, compacting):
    store = PointStore(spark, tmp_path / "s")
    output_dirs = (tmp_path / "s", tmp_path / "q")
    for job, values, expected in [
        (ingest.ingest, [1], 1),
        (ingest.merge_backlog, [5], 5),
        (ingest.ingest, [1], 5),
        (ingest.ingest, [1, 2], 2),
    ]:
        job(
            make_feed(
                spark, [("stats/social/a", make_payload(MONDAY, n=n)) for n in values]
            ),
            *output_dirs,
        )
        if compacting:
            store.compact()
        assert collect_rows(current_points(store.points()), "value") == [(expected,)]


def test_retention_counts_each_point_once_despite_interruptions_and_late_data(
    spark, tmp_path, monkeypatch
):
    log = make_point_log(
        spark,
        [
            make_point(timestamp_at(hours=hour), hour)
            for hour in (1, 2, 25, 25.5, 26, 49)
        ],
    )
    store = maintenance.load_points(log, tmp_path / "raw")
    tiered_store = TieredStore(spark, tmp_path / "raw", tmp_path / "summaries")

    def collect_tier_rows():
        rows = collect_rows(
            tiered_store.read(), "period_start", "tier", "n_points", "last_value"
        )
        return [row[1:] for row in rows]

    with monkeypatch.context() as patch:
        patch.setattr(Table, "retire", lambda *_: None)
        tiered_store.roll_up(date(2024, 1, 2), date(2024, 1, 3), tmp_path / "late")
    assert collect_tier_rows() == [
        ("day", 2, 2),
        ("hour", 2, 25.5),
        ("hour", 1, 26),
        ("raw", 1, 49),
    ]

    store.merge(make_point_log(spark, [make_point(MONDAY, 0)]))
    for should_reload in (False, False, True):
        assert not Table(spark, tmp_path / "late").parts()
        if should_reload:
            maintenance.load_points(log, tmp_path / "raw")
        tiered_store.roll_up(date(2024, 1, 3), date(2024, 1, 3), tmp_path / "late")
        assert collect_tier_rows() == [("day", 3, 2), ("day", 3, 26), ("raw", 1, 49)]
    assert [part.partition for part in store.parts()] == ["2024-01-03"]


def test_expired_day_accepts_late_points_drops_duplicates_and_quarantines_corrections(
    spark, tmp_path
):
    store = PointStore(spark, tmp_path / "raw")
    quarantine_dir = tmp_path / "late"
    tiered_store = TieredStore(spark, tmp_path / "raw", tmp_path / "summaries")
    # Tuples are (second, value, seq). Batch two has a recovered point, a redelivery and a correction.
    for writes in [(1, 1, 10), (2, 2, 11)], [(0, 7, 1), (2, 2, 12), (1, 9, 13)]:
        store.add_writes(
            table(
                spark,
                POINTS,
                [(*make_point(timestamp_at(s), v), seq) for s, v, seq in writes],
            )
        )
        tiered_store.roll_up(date(2024, 1, 2), date(2024, 1, 2), quarantine_dir)
    assert collect_rows(tiered_store.read(), "n_points", "sum_value") == [(3, 10)]
    assert collect_rows(
        Table(spark, quarantine_dir).read(), "seq", "value", "reason"
    ) == [(13, 9, "expired")]


def test_rollup_refresh_writes_only_affected_rows_and_recomputes_extremes(
    spark, tmp_path
):
    log = make_point_log(
        spark,
        [
            make_point(timestamp_at(0), 99),
            make_point(timestamp_at(1), 2),
            make_point(timestamp_at(0), 5, "stars"),
        ],
    )
    store = maintenance.load_points(log, tmp_path / "store")
    maintenance.build_daily_rollup(log, tmp_path / "daily")
    correction_df = make_point_log(spark, [make_point(timestamp_at(0), 1)])
    store.merge(correction_df)
    for n_writes in (1, 2):
        rollup = maintenance.refresh_daily_rollup(
            store.points(), correction_df, tmp_path / "daily"
        )
        assert rollup.changes.read().count() == 2 + n_writes
        assert collect_rows(
            rollup.read(), "field", "n_points", "max_value", "touched"
        ) == [
            ("pulls", 2, 2, True),
            ("stars", 1, 5, False),
        ]
