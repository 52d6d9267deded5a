"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor

from pyspark.sql.functions import col, explode, expr, when

from tests.support import MONDAY, make_point_log, make_point, collect_rows
from uptake.operators import feed_audit, sketches
from uptake.queries import aggregates, feed
from uptake.schemas import SERIES


def test_quartile_rank_error_is_within_one_percent(spark, data_dir, stated):
    groups = defaultdict(list)
    for *key, value in collect_rows(
        stated("current_points"), "measurement", "field", "week_start", "value"
    ):
        groups[tuple(key)].append(value)
    actual = collect_rows(aggregates.approx_quantiles(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (*key, pct) for key in groups for pct in (25, 50, 75)
    ]
    for *key, pct, n, estimate in actual:
        values = groups[tuple(key)]
        min_rank = max(floor((pct - 1) * n / 100), 1)
        max_rank = min(ceil((pct + 1) * n / 100) + 1, n)
        assert (
            n == len(values)
            and values[min_rank - 1] <= estimate <= values[max_rank - 1]
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir, stated):
    series_by_day = defaultdict(list)
    for *series, ts in collect_rows(stated("write_points"), *SERIES, "ts"):
        series_by_day[series[0], ts.date()].append(tuple(series))
    actual = collect_rows(aggregates.approx_series_cardinality(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(rows)) for key, rows in series_by_day.items()
    )
    for measurement, day, _, *estimates in actual:
        trailing_week = [
            set(series_by_day.get((measurement, day - timedelta(lag)), ()))
            for lag in range(7)
        ]
        exact_sets = (
            trailing_week[0],
            {series[3] for series in trailing_week[0]} - {None},
            set().union(*trailing_week),
        )
        for estimate, members in zip(estimates, exact_sets, strict=True):
            assert abs(estimate - len(members)) <= max(2, 0.05 * len(members))


def test_cardinality_distinguishes_series_by_null_tag_position(spark):
    base_df = make_point_log(spark, [make_point(MONDAY, 1)]).withColumn(
        "n", explode(expr("sequence(1, 100000)"))
    )
    points_df = base_df.withColumn("org", col("n").cast("string"))
    points_df = points_df.union(base_df.withColumn("repo", col("n").cast("string")))
    [(n_series, n_orgs)] = collect_rows(
        sketches.series_cardinality(points_df), "n_series", "n_orgs"
    )
    assert abs(n_series / 200_000 - 1) < 0.05 and abs(n_orgs / 100_000 - 1) < 0.05


def assert_heavy_hitters(actual, exact_counts: Counter):
    total = exact_counts.total()
    reported_topics = {topic for topic, _, _ in actual}
    assert (
        reported_topics
        >= {topic for topic, n in exact_counts.items() if n >= total / 100}
        != set()
    )
    for topic, estimate, n_total in actual:
        assert n_total == total and exact_counts[topic] >= total / 200
        assert abs(estimate - exact_counts[topic]) <= total / 200


def test_finds_frequent_topics_in_sample_feed(spark, data_dir, stated):
    exact_counts = Counter(
        dict(collect_rows(stated("topic_tags"), "topic", "n_messages"))
    )
    assert_heavy_hitters(
        collect_rows(feed.approx_frequent_topics(spark, data_dir)), exact_counts
    )


def test_finds_frequent_topics_in_long_tail_distribution(spark):
    row_id = col("id")
    topic = when(row_id % 100 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    messages = spark.range(200_000).select(topic.cast("string").alias("topic"))
    exact_counts = Counter(topic for (topic,) in collect_rows(messages))
    assert_heavy_hitters(
        collect_rows(feed_audit.find_frequent_topics(messages)), exact_counts
    )
    assert (
        collect_rows(feed_audit.find_frequent_topics(messages.where("topic = 'none'")))
        == []
    )
