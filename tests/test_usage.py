"""Tests for weekly repository hit aggregation and OS name matching."""

import random
import re

import pytest

from tests.support import MONDAY, collect_rows, table
from uptake import schemas
from uptake.operators import usage
from uptake.plans.maintenance import backfill_usage

HITS_SCHEMA = "os_name string, repo_tag string, weeknum int, hits bigint"
ROWS = [
    ("Acme Linux", "epel-8", 101, 10),
    ("ACME LINUX", "epel-8", 101, 5),
    ("Acme Linux", "epel-9", 101, 7),
    ("Acme Linux", "epel-09", 101, None),
    ("Acme", "epel-10", 101, 2),
    ("Acme Linux", "epel-testing-9", 101, 100),
    ("Acme Linux", "EPEL-9", 101, 200),
    ("Acme Linux", "epel-9\n", 101, 300),
    ("Acme Linux", None, 101, 300),
    (None, "epel-9", 101, 300),
    ("Acme Linux", "epel-9", None, 300),
    ("Acme Linux", "epel-8", 100, 400),
    ("Cinder OS", "epel-8", 100, 50),
]


def make_targets(spark, *patterns):
    rows = [
        (target_id, "epel", "acme", None, pattern)
        for target_id, pattern in enumerate(patterns)
    ]
    return table(spark, schemas.TARGETS, rows)


def test_weekly_usage_reports_latest_week_by_version_and_in_total(spark):
    expected = {
        "acme%": {"8": 15, "9": 7, "09": 0, "10": 2, "all": 24},
        None: {"10": 2, "all": 2},
        "": {"10": 2, "all": 2},
        "acme_linux": {"8": 15, "9": 7, "09": 0, "all": 22},
        "cinder%": {"all": 0},
        "acme\\%": {"all": 0},
    }
    result = usage.weekly_usage(
        table(spark, HITS_SCHEMA, ROWS), make_targets(spark, *expected), MONDAY
    )
    assert collect_rows(result, "target_id", "version", "hits") == sorted(
        (target_id, *row)
        for target_id, hits_by_version in enumerate(expected.values())
        for row in hits_by_version.items()
    )


def test_empty_input_returns_zero_total(spark):
    result = usage.weekly_usage(
        table(spark, HITS_SCHEMA, []), make_targets(spark, "%"), MONDAY
    )
    assert collect_rows(result) == [
        (0, "acme", "all", 0, "stats/usage/epel/acme/all", MONDAY)
    ]


def test_repo_tag_without_version_raises_error(spark):
    with pytest.raises(Exception, match="no version in repository tag extras"):
        usage.with_version(table(spark, HITS_SCHEMA, [("a", "extras", 1, 1)])).collect()


def test_backfill_overwrites_only_weeks_in_input(spark, tmp_path):
    targets = make_targets(spark, "cinder%")
    backfill_usage(table(spark, HITS_SCHEMA, ROWS), targets, tmp_path)
    history = backfill_usage(
        table(spark, HITS_SCHEMA, [("Cinder", "epel-9", 101, 3)]), targets, tmp_path
    )
    assert collect_rows(history.read(), "weeknum", "version", "hits") == [
        (100, "8", 50),
        (100, "all", 50),
        (101, "9", 3),
        (101, "all", 3),
    ]
