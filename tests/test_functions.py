"""Tests for column functions, mostly against their Python standard library equivalents."""

import base64
import posixpath
import random
import struct
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from math import isfinite

import pytest
from pyspark.sql.functions import array, to_json

from tests.support import timestamp_at, evaluate
from uptake.functions import paths, periods, strict_json, text
from uptake.functions.numbers import format_plain_decimal


def assert_cases(spark, column_fn, cases: dict, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, cases, data_type), strict=True))
        == cases
    )


def test_strict_json_accepts_only_one_complete_value(spark):
    # The malformed inputs are synthetic.
    malformed = [
        None,
        "",
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},2',
        '{"a":1},2]',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"x\ty"}',
        '{"a":',
    ]
    valid = {
        ' {"a":1}\n': '{"a":1}',
        '{"a":1,"a":2}': '{"a":2}',
        "null": "null",
        "[1]": "[1]",
    }
    assert_cases(
        spark,
        lambda col: to_json(strict_json.parse(col)),
        dict.fromkeys(malformed) | valid,
    )


def test_counters_must_be_64_bit_integers(spark):
    valid = {
        "80": 80,
        "80.0": 80,
        "8e1": 80,
        "800.00": 800,
        "-0.0": 0,
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    invalid = [
        '"80"',
        "80.5",
        "1e-30",
        "true",
        "null",
        "[1]",
        "{}",
        str(2**63),
        "1e19",
        "1e400",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert_cases(
        spark, lambda col: strict_json.integer_value(strict_json.parse(col)), cases
    )


def test_message_timestamps_are_parsed_strictly(spark):
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "2024-01-01T00:00:00.5Z",
        "2024-01-01T00:00:00+00:00",
        "2024-01-01 00:00:00Z",
        "2024-1-1T00:00:00Z",
        "2024-01-01T00:00:00Z\n",
        "0000-01-01T00:00:00Z",
    ]
    cases = {"2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59)} | dict.fromkeys(
        invalid
    )
    assert_cases(spark, periods.parse_message_time, cases)


def test_periods_handle_pre_epoch_timestamps(spark):
    timestamps = [
        timestamp_at(0),
        timestamp_at(-1),
        timestamp_at(days=6.9),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1900, 3, 1),
    ]
    week_starts = [(ts - timedelta(ts.weekday())).date() for ts in timestamps]
    assert evaluate(spark, periods.week_start, timestamps, "timestamp") == week_starts
    assert evaluate(spark, periods.to_utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


@pytest.mark.parametrize("given", ["", "5", "m", "1.5h", "-1d", "3y"])
def test_rejects_malformed_durations(given):
    with pytest.raises(ValueError):
        periods.parse_duration(given)


def test_plain_decimals_use_shortest_round_trip_representation(spark):
    cases = {
        4.3e9: "4300000000",
        0.125: "0.125",
        -2.5: "-2.5",
        1e-7: "0.0000001",
        2e23: "2" + "0" * 23,
        0.1 + 0.2: "0.30000000000000004",
        None: None,
    }
    assert_cases(spark, format_plain_decimal, cases, "double")
    rng = random.Random(1)
    values = [5e-324, *filter(isfinite, struct.unpack("500d", rng.randbytes(4000)))]
    for value, formatted in zip(
        values, evaluate(spark, format_plain_decimal, values, "double"), strict=True
    ):
        assert float(formatted) == value and "e" not in formatted.lower()
        shortest_digits = Decimal(repr(value)).normalize().as_tuple().digits
        assert len(formatted.replace(".", "").strip("-0")) == len(shortest_digits)


def test_path_functions_match_standard_library(spark):
    segments = ["", ".", "..", "var", "log", "a.b.c", ".x"]
    input_paths = sorted(
        {"/".join(parts) for n in range(5) for parts in product(segments, repeat=n)}
    )

    def parse_with_spark(path):
        normalized = paths.normalize_path(path)
        extractors = (paths.basename, paths.dirname, paths.stem)
        return array(
            normalized,
            *(extract(normalized) for extract in extractors),
            paths.relative_to(normalized, "/var/log"),
        )

    def parse_with_posixpath(path):
        normalized = posixpath.normpath("///" + path if path.startswith("/") else path)
        basename = posixpath.basename(normalized) or "/"
        relative = (
            posixpath.relpath(normalized, "/var/log")
            if normalized.startswith("/")
            else None
        )
        return [
            normalized,
            basename,
            posixpath.dirname(normalized) or ".",
            basename.rsplit(".", 1)[0],
            relative,
        ]

    assert evaluate(spark, parse_with_spark, [*input_paths, None]) == [
        *map(parse_with_posixpath, input_paths),
        [None] * 5,
    ]


def test_title_case_splits_on_spaces_only(spark):
    assert_cases(
        spark,
        text.title_case,
        {"ÉCOLE  gnu/LINUX": "École  Gnu/linux", "ßa": "SSa", "": ""},
    )


def test_decodes_only_unambiguous_base64(spark):
    encoded = base64.b64encode("Größe Linux".encode()).decode()
    encoded_binary = base64.b64encode(b"\xff" * 12).decode()
    unchanged = [
        "QWNtZQ==",
        encoded.rstrip("="),
        f"{encoded}\n",
        encoded_binary,
        "Acme Linux 1",
    ]
    assert_cases(
        spark,
        text.decode_base64,
        {encoded: "Größe Linux", **{value: value for value in unchanged}},
    )


def test_globs_require_full_match(spark):
    cases = {
        "a_users": True,
        "_users": True,
        "c\nd": True,
        "o.k": True,
        "oak": False,
        "o.k\n": False,
    }
    assert_cases(
        spark, lambda name: name.rlike(text.glob_regex("*_users", "c*", "o.k")), cases
    )
