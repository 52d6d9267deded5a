"""Tests for relabelling, reshaping and user-defined functions."""

import posixpath
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    MONDAY,
    timestamp_at,
    make_point_log,
    make_point,
    collect_rows,
    table,
)
from uptake.functions.periods import DAY
from uptake.operators import aggregates, conversions, labels, reshape
from uptake.operators.labels import Relabelling, RewriteRule
from uptake.queries import transforms


def test_rewrite_rule_anchors_apply_to_entire_string(spark):
    rules = [
        RewriteRule("text", r" +$", ""),
        RewriteRule("text", r"^a(?<rest>.*)[$]\$$", "${rest}", into="found"),
    ]
    df = table(spark, "text string", zip(["a\rb$$ ", "a$$", "a$$ \n", "a\nb$$"]))
    assert collect_rows(labels.rewrite(df, rules)) == [
        ("a\nb$$", None),
        ("a\rb$$", "\rb"),
        ("a$$", ""),
        ("a$$ \n", None),
    ]


def test_fill_defaults_replaces_only_null_empty_and_all_space_strings(spark):
    df = table(spark, "n int, text string", enumerate([None, "", "  ", "\t", " a "]))
    filled_rows = collect_rows(labels.fill_defaults(df, {"text": "?", "added": 0}))
    assert [row[1:] for row in filled_rows] == [
        (text, 0) for text in ["?", "?", "?", "\t", " a "]
    ]


def test_placeholders_in_tag_values_are_not_expanded(spark):
    log = make_point_log(spark, [make_point(MONDAY, 1, org="{host}%s")])
    assert collect_rows(
        labels.compose_tag(log, "label", "{org}/{repo}{{}}"), "label"
    ) == [("{host}%s/{}",)]


def test_date_tags_follow_daylight_saving_and_overflow_to_null(spark):
    log = make_point_log(
        spark, [make_point(timestamp_at(days=days), 1) for days in (0, 182, 100_000)]
    )
    tagged_df = labels.date_tag(
        labels.date_tag(log, "ns", "unix_ns"), "hour", "HH", zone="Europe/Berlin"
    )
    rows = collect_rows(tagged_df, "ts", "hour", "ns")
    assert [hour for _, hour, _ in rows[:2]] == ["01", "02"]
    assert (rows[0][2], rows[2][2]) == (1_704_067_200 * 10**9, None)


def test_limit_tags_rejects_keep_list_exceeding_limit(spark):
    with pytest.raises(ValueError):
        labels.limit_tags(make_point_log(spark, []), 1, ["org", "repo"])


def test_new_and_renamed_tags_propagate_to_downstream_operators(spark):
    log = labels.relabel(
        make_point_log(spark, [make_point(MONDAY, 1, org="a")]),
        Relabelling(tags={"org": "team"}),
    )
    combined_df = labels.add_copies(
        log, log.team == "a", Relabelling(set_tags={"env": "copy"})
    )
    assert collect_rows(aggregates.min_max(combined_df, DAY), "team", "env") == [
        ("a", None),
        ("a", "copy"),
    ]


def test_columns_are_cast_by_name_pattern(spark):
    schema = "a_users string, b_users double, ok boolean, big double, other string"
    df = table(spark, schema, [("12.9", -1e10, True, 4.3e9, "1")])
    converted_df = conversions.cast_columns(
        df, integer=["*_users"], float=["ok"], string=["big"]
    )
    assert collect_rows(converted_df) == [(12, -(10**10), 1.0, "4300000000", "1")]


def test_tag_value_becomes_measurement_name(spark):
    log = make_point_log(
        spark, [make_point(MONDAY, 1, platform="github"), make_point(MONDAY, 2)]
    )
    renamed_df = conversions.tag_to_measurement(log, "platform")
    assert "platform" not in renamed_df.columns
    assert collect_rows(renamed_df, "measurement", "value") == [
        ("github", 1),
        ("usage", 2),
    ]


def test_user_function_can_return_any_number_of_metrics(spark):
    def repeat_metric(metric, step):
        for n in range(int(metric.fields["pulls"])):
            yield replace(metric, tags={"org": str(n)}, ts=metric.ts + n * step)

    log = make_point_log(
        spark,
        [
            make_point(timestamp_at(0), 2),
            make_point(timestamp_at(0), 7, "stars"),
            make_point(timestamp_at(1), 0),
        ],
    )
    transformed_df = reshape.apply_function(log, repeat_metric, {"step": DAY})
    assert collect_rows(transformed_df, "org", "host", "field", "value", "ts") == [
        (str(n), None, field, value, timestamp_at(days=n))
        for n in (0, 1)
        for field, value in [("pulls", 2), ("stars", 7)]
    ]
    assert collect_rows(
        reshape.apply_function(log, lambda metric: metric)
    ) == collect_rows(log.drop("seq"))


def test_user_function_cannot_add_tags_missing_from_schema(spark):
    log = make_point_log(spark, [make_point(MONDAY, 1)])
    with pytest.raises(Exception, match="no column for tags"):
        reshape.apply_function(
            log, lambda metric: replace(metric, tags={"new": "x"})
        ).collect()


def test_path_tags_match_posixpath_on_sample_files(spark, data_dir):
    files = pq.read_table(f"{data_dir}/metric_files.parquet")
    origin_paths = dict(collect_rows(files, "file_name", "origin_path"))
    tagged_rows = collect_rows(transforms.path_tags(spark, data_dir))
    assert [row[0] for row in tagged_rows] == list(origin_paths)
    for (
        name,
        posix_path,
        normalized_path,
        basename,
        dirname,
        stem,
        relative_path,
    ) in tagged_rows:
        if origin_paths[name] is None:
            assert {
                posix_path,
                normalized_path,
                basename,
                dirname,
                stem,
                relative_path,
            } == {None}
            continue
        assert posix_path == origin_paths[name].replace("\\", "/")
        assert normalized_path == posixpath.normpath(posix_path).replace("//", "/")
        assert normalized_path == posixpath.normpath(posixpath.join(dirname, basename))
        assert relative_path == (
            posixpath.relpath(normalized_path, "/var/log")
            if normalized_path[0] == "/"
            else None
        )
