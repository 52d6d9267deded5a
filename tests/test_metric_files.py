"""Tests for reading and writing line protocol metric files. Malformed lines are synthetic."""

import os
import random
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import (
    MONDAY,
    assert_same_rows,
    timestamp_at,
    make_feed,
    make_point_log,
    make_payload,
    make_point,
    collect_rows,
    table,
)
from uptake.operators.series import current_points
from uptake.plans import archive, history, maintenance
from uptake.queries import store
from uptake.schemas import SERIES
from uptake.sources import metric_files
from uptake.sources.metric_files import FileChoice, lines_to_points, parse_lines
from uptake.sources.point_store import PointStore
from uptake.sources.tables import Table
from uptake.streaming.folders import (
    _FileQueueStreamReader,
    watch_folder,
    with_ignored_files,
)

NAME = r"(?:[^,= \\]|\\[,= \\])+"
VALUE = (
    r'-?\d+i|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false|"(?:[^"\\]|\\.)*"'
)
FIELD = rf"{NAME}=(?:{VALUE})"


def reference_parse_line(line):
    """Parse a line into points using a reference regex. Return None if it is malformed."""
    match = re.fullmatch(
        rf"({NAME})((?:,{NAME}={NAME})*) ({FIELD}(?:,{FIELD})*) (-?\d+)", line
    )
    if not match:
        return None
    tags = re.findall(f",({NAME})=({NAME})", match[2])
    fields = re.findall(f"({NAME})=({VALUE})(?:,|$)", match[3])
    if len(dict(tags)) < len(tags) or len(dict(fields)) < len(fields):
        return None

    def unescape(text):
        return text and re.sub(r"\\(.)", r"\1", text)

    return [
        (line, match[1], unescape(dict(tags).get("a")), name, float(text.rstrip("i")))
        for name, text in fields
        if text[0] in "-0123456789"
    ]


def test_parser_matches_reference_regex_on_fuzzed_lines(spark):
    rng, lines = random.Random(7), set()
    seed_lines = [
        r'm\ 1,a=x\,a\=\\,b="y" a=1.5e1,s="p, q=\"\\",b=-2i 7',
        'm a="",b=true,"c="x",d=0 -1',
    ]
    for _ in range(6000):
        chars = list(rng.choice(seed_lines))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 2)] = rng.choice([*'ab,= \\"0ie.-', ""])
        lines.add("".join(chars))
    parsed_df = parse_lines(
        table(spark, "line string, text string", zip(lines, lines)), tags=["a"]
    )
    expected = {line: reference_parse_line(line) for line in lines}
    assert dict(collect_rows(parsed_df, "line", "is_bad")) == {
        k: v is None for k, v in expected.items()
    }
    actual = collect_rows(
        lines_to_points(parsed_df), "text", "measurement", "a", "field", "value"
    )
    assert_same_rows(actual, [row for rows in expected.values() for row in rows or ()])


def test_timestamps_are_floored_to_seconds_and_must_fit_int64(spark):
    lines = [f"m a=1 {nanos}" for nanos in (-1, 1_999_999_999, 2**63)] + [
        "#m a=1 1",
        "",
    ]
    parsed_df = parse_lines(table(spark, "n int, line string", enumerate(lines)))
    assert [row[1:] for row in collect_rows(parsed_df, "n", "is_bad", "ts")] == [
        (False, datetime(1969, 12, 31, 23, 59, 59)),
        (False, datetime(1970, 1, 1, 0, 0, 1)),
        (True, None),
        (False, None),
        (False, None),
    ]


def test_archive_round_trips_exactly_and_is_fully_overwritten(spark, tmp_path):
    edge_case_series = {"measurement": "a/b, é", "org": 'x=\\ "y"', "repo": "\\"}
    values = [0.1 + 0.2, -1e-9, 1e22, 4.3e9, 0]
    points = [
        make_point(timestamp_at(n), value, 'f, ="', **edge_case_series)
        for n, value in enumerate(values)
    ]
    points += [
        make_point(timestamp_at(0), 1, "g", **edge_case_series),
        make_point(datetime(1969, 1, 1), 2),
    ]
    output_dirs = tmp_path / "archive", tmp_path / "unwritable"
    for version in ([make_point(MONDAY, 5, "gone")], points):
        archive.write_archive(
            make_point_log(spark, version), *output_dirs, lines_per_file=2
        )
    parsed_df = archive.read_archive(spark, output_dirs[0])
    assert_same_rows(
        collect_rows(lines_to_points(parsed_df).drop("file_name")), points, tolerance=0
    )
    assert collect_rows(archive.describe_archive(parsed_df), "n_lines", "n_files") == [
        (1, 1),
        (5, 3),
    ]


def test_unserializable_points_are_quarantined_and_valid_points_restored(
    spark, tmp_path
):
    ts_bounds = datetime(1677, 9, 21, 0, 12, 44), datetime(2262, 4, 11, 23, 47, 16)
    valid_points = [make_point(ts, 1) for ts in ts_bounds]
    expected_rejects = {
        make_point(datetime(1, 1, 8), 1): "time_out_of_range",
        make_point(ts_bounds[0] - timedelta(seconds=1), 1): "time_out_of_range",
        make_point(ts_bounds[1] + timedelta(seconds=1), 1): "time_out_of_range",
        make_point(datetime(9999, 1, 1), 1): "time_out_of_range",
        make_point(MONDAY, 1, measurement="#a"): "comment",
        make_point(MONDAY, 1, "two\nlines"): "bad_name",
        make_point(MONDAY, 1, ""): "bad_name",
        make_point(MONDAY, float("inf")): "out_of_range",
    }
    archive_dir, quarantine_dir, store_dir, rejects_dir = (
        tmp_path / name for name in "ahsr"
    )
    quarantine = archive.write_archive(
        make_point_log(spark, [*valid_points, *expected_rejects]),
        archive_dir,
        quarantine_dir,
    )
    assert {
        row[:-1]: row[-1] for row in collect_rows(quarantine.read().drop("seq"))
    } == expected_rejects
    restored_df = archive.restore_archive(spark, archive_dir, store_dir, rejects_dir)
    assert collect_rows(restored_df, *SERIES, "field", "value", "ts") == valid_points


def write_files(directory, contents, encoding="utf-8"):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode(encoding))
    return directory


def test_restore_keeps_last_write_and_quarantines_invalid_records(spark, tmp_path):
    contents = {
        "_old/a=b/.x.out": "m\\ é a=1,b=1 1\nm\\ é a=2 2\nm a=\n",
        "new.out": "m\\ é a=3 3\nm\\ é a=4,b=1e999 4",
        "new.out.tmp": "m\\ é a=5 5",
    }
    input_dir = write_files(tmp_path / "in", contents, "utf-16")
    file_options = FileChoice(["**/*.out"], encoding="utf-16")
    for _ in range(2):
        restored_df = archive.restore_archive(
            spark, input_dir, tmp_path / "s", tmp_path / "q", file_options
        )
    expected = [("m é", "a", 4, 4), ("m é", "b", 1, 1)]
    assert (
        collect_rows(restored_df, "measurement", "field", "value", "n_writes")
        == expected
    )
    assert current_points(PointStore(spark, tmp_path / "s").points()).count() == 2
    assert collect_rows(
        Table(spark, tmp_path / "q").read(), "file_name", "line_number", "reason"
    ) == [
        ("_old/a=b/.x.out", 3, "bad_line"),
        ("new.out", 2, "out_of_range"),
    ]


def test_sample_store_archive_contains_all_points(spark, data_dir, stated):
    lines = defaultdict(list)
    for measurement, ts, values in collect_rows(
        stated("merge_fields"), "measurement", "ts", "field_values"
    ):
        lines[measurement, ts.date()].append(values)
    expected = [
        (*key, len(v), sum(map(len, v)), sum(map(sum, v))) for key, v in lines.items()
    ]
    assert_same_rows(
        collect_rows(store.write_metric_files(spark, data_dir).drop("n_files")),
        expected,
    )


def test_exported_lines_are_escaped_and_ordered(spark, tmp_path):
    feed_df = make_feed(
        spark,
        [
            (
                "stats/social/a b",
                make_payload(MONDAY, **{"é": 1.5e3, "a,": -2.5, "Z": 1}),
            )
        ],
    )
    archive.export_lines(feed_df, tmp_path)
    assert "".join(
        path.read_text("utf-8") for path in tmp_path.rglob("part-*.txt")
    ) == (
        r"social,host=collector.example,topic=stats/social/a\ b Z=1,a\,=-2.5,é=1500"
        " 1704067200000000000\n"
    )


@pytest.fixture
def dropped(tmp_path):
    contents = {
        "a +%41.out": "# note\r\n\r\nm a=1,b=2 1\r\nm a=4 1",
        "bad.out": "m a=8 1\nm a=1\rm a=1 1\nm\nm\n",
        "empty.out": "",
        "c.OUT": "m a=16 1\n",
    }
    return write_files(tmp_path / "in", contents)


def test_load_files_keeps_valid_lines(spark, dropped, tmp_path):
    points_df = archive.load_files(spark, str(dropped), tmp_path / "rejects")
    assert collect_rows(points_df.groupBy("file_name").sum("value")) == [
        ("a +%41.out", 7),
        ("bad.out", 8),
    ]
    assert (
        collect_rows(Table(spark, tmp_path / "rejects").read(), "file_name")
        == [("bad.out",)] * 3
    )


def test_watcher_recovers_from_crash_while_moving_files(spark, dropped, monkeypatch):
    processed_dir, error_dir, tables_dir, checkpoint_dir = (
        dropped.with_name(name) for name in "detp"
    )
    job = watch_folder(spark, str(dropped), processed_dir, error_dir, tables_dir)
    original_move_files = metric_files.move_files

    def move_one_and_crash(moves_df, folder):
        original_move_files(moves_df.where("file_name = 'bad.out'"), folder)
        raise OSError("crash")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="crash"):
        patch.setattr(metric_files, "move_files", move_one_and_crash)
        job.drain(str(checkpoint_dir))
    job.drain(str(checkpoint_dir))
    assert collect_rows(with_ignored_files(job.read(), dropped)) == [
        ("a +%41.out", "finished", 3, 7, 0),
        ("bad.out", "error", 0, 0, 3),
        ("c.OUT", "ignored", 0, 0, None),
        ("empty.out", "finished", 0, 0, 0),
    ]
    listings = [
        sorted(path.name for path in directory.iterdir())
        for directory in (dropped, processed_dir, error_dir)
    ]
    assert listings == [["c.OUT"], ["a +%41.out", "empty.out"], ["bad.out"]]


EDGE_CASE_FILENAMES = [".a.out", "_a.out", "a:b.out", "a=[*].out"]


def test_load_files_reads_edge_case_filenames_and_preserves_escaped_names(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path / "in", dict.fromkeys(EDGE_CASE_FILENAMES, r"m\ n,org=o\ p a\,b=1 1")
    )
    points_df = archive.load_files(spark, input_dir, tmp_path / "rejects")
    assert collect_rows(points_df, "file_name", "measurement", "org", "field") == [
        (name, r"m\ n", "o p", r"a\,b") for name in EDGE_CASE_FILENAMES
    ]


def test_watcher_ingests_stable_files_including_reused_filenames(spark, tmp_path):
    input_dir, processed_dir, error_dir, tables_dir, checkpoint_dir = (
        tmp_path / name for name in "idetp"
    )
    file_options = FileChoice(ignore=["skip*"], settle=timedelta(hours=1))
    job = watch_folder(
        spark,
        input_dir,
        processed_dir,
        error_dir,
        tables_dir,
        file_options,
        max_files=3,
    )
    write_files(input_dir, {"fresh.out": "m a=1 1"})
    for names, value in ([*EDGE_CASE_FILENAMES, "skip.out"], 1), (["_a.out"], 2):
        for name in names:
            os.utime(write_files(input_dir, {name: f"m a={value} 1"}) / name, (0, 0))
        job.drain(str(checkpoint_dir))
    report_df = with_ignored_files(job.read(), input_dir, file_options)
    first_run_rows = [(name, "finished", 1) for name in EDGE_CASE_FILENAMES]
    expected = [*first_run_rows, ("_a.out", "finished", 2), ("skip.out", "ignored", 0)]
    assert collect_rows(report_df, "file_name", "outcome", "value_sum") == sorted(
        expected
    )
    assert sorted(path.name for path in input_dir.iterdir()) == [
        "fresh.out",
        "skip.out",
    ]


def test_merge_collectors_prefers_store_and_flags_conflicts(spark, tmp_path):
    epoch_seconds = int(MONDAY.replace(tzinfo=UTC).timestamp())
    contents = {
        "settled.out": f"usage,host=a pulls=5,stars=1 {epoch_seconds}000000000\n"
        f"usage stars=9 {epoch_seconds}000000000\nusage,host=a stars=2 {epoch_seconds}000000000",
        "damaged.out": f"usage pulls=6 {epoch_seconds}000000000\nusage",
        "unsettled.out": f"usage pulls=7 {epoch_seconds}000000000",
    }
    input_dir = write_files(tmp_path / "in", contents)
    store_dir = tmp_path / "store"
    for name in contents:
        age_ms = 49 if name == "unsettled.out" else 50
        os.utime(input_dir / name, ns=((epoch_seconds * 1000 - age_ms) * 10**6,) * 2)
    maintenance.load_points(make_point_log(spark, [make_point(MONDAY, 5)]), store_dir)
    for _ in range(2):
        merged_table = history.merge_collectors(
            store_dir,
            make_feed(spark, []),
            input_dir,
            MONDAY,
            tmp_path / "out",
            tmp_path / "q",
        )
    columns = "field", "value", "host", "n_readings", "n_hosts", "conflict"
    assert collect_rows(merged_table.read(), *columns) == [
        ("pulls", 5, "h", 2, 2, False),
        ("stars", 2, "a", 3, 2, True),
    ]
    assert len(list(input_dir.iterdir())) == 3


def test_small_file_backlog_is_processed_in_one_batch(spark, tmp_path):
    input_dir, processed_dir, error_dir, tables_dir, checkpoint_dir = (
        tmp_path / name for name in "idetp"
    )
    write_files(input_dir, {f"{i}.out": "m a=1 1" for i in range(2100)})
    job = watch_folder(spark, input_dir, processed_dir, error_dir, tables_dir)
    job.drain(str(checkpoint_dir))
    assert collect_rows(job.read(), "outcome", "n_points") == [("finished", 1)] * 2100
    assert len(list(processed_dir.iterdir())) == 2100
    assert len(Table(spark, tables_dir / "ledger").parts()) == 1


def test_reader_caches_file_listing_and_defers_modified_files(tmp_path):
    def read_next_batch():
        (partition,) = reader.partitions({}, reader.latestOffset())
        return [name for name, *_ in reader.read(partition)]

    for mtime, name in enumerate(["a.out", "b.out", "c.out"], 1):
        os.utime(write_files(tmp_path, {name: "m a=1 1"}) / name, (mtime, mtime))
    reader = _FileQueueStreamReader(f"file:{tmp_path}", FileChoice(), None, max_bytes=1)
    assert read_next_batch() == ["a.out"]
    write_files(tmp_path, {"b.out": "m a=22 1"})
    assert [read_next_batch() for _ in range(5)] == [
        [],
        ["c.out"],
        ["a.out"],
        ["c.out"],
        ["b.out"],
    ]
