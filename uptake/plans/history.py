"""Build the merged history and feed histogram tables from multiple inputs in a single run."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from uptake.operators import aggregates, series
from uptake.operators.distribution import materialize
from uptake.operators.messages import DecodingConfig
from uptake.plans.archive import quarantine_lines
from uptake.plans.ingest import decoded_points, merge_backlog
from uptake.sources import metric_files
from uptake.sources.metric_files import FileChoice
from uptake.sources.point_store import PointStore, with_day, drop_overridden
from uptake.sources.tables import Table, replace_table

STABLE_FILES = FileChoice(settle=timedelta(milliseconds=50))


def merge_collectors(
    store_path: str,
    messages: DataFrame,
    landing_dir: str,
    run_time: datetime,
    output_path: str,
    quarantine_dir: str,
    file_filter: FileChoice = STABLE_FILES,
    decoding: DecodingConfig = DecodingConfig(),
) -> Table:
    """Upsert messages into a store, then rebuild the history from the store and landing files.

    Overwrites `output_path`. A landing file is loaded in full or not at all: it must match the
    filter, be stable at `run_time` and have no malformed lines. Files are never moved. Rejected
    messages and lines go to separate tables under `quarantine_dir`.
    """
    spark = messages.sparkSession
    merge_backlog(messages, store_path, f"{quarantine_dir}/messages", decoding)
    lines = metric_files.read_selected_lines(spark, landing_dir, file_filter, run_time)
    parsed = quarantine_lines(
        metric_files.parse_lines(lines), f"{quarantine_dir}/lines"
    )
    file_points = metric_files.lines_to_points(
        metric_files.filter_valid_files(parsed), "line_number"
    )
    # Each line is a distinct reading: it is shuffled with the store's rows but overwrites nothing.
    lineage_cols = "file_name", "line_number"
    file_points = file_points.withColumns(
        {"_line": struct(*lineage_cols), "seq": lit(0)}
    ).drop(*lineage_cols)
    combined = (
        PointStore(spark, store_path)
        .writes()
        .unionByName(file_points, allowMissingColumns=True)
    )
    log = drop_overridden(series.repartition_by_time(combined, "host"))
    readings = series.current_points(log, within=["day", "_line"])
    history = series.merge_hosts(
        readings, last=col("_line").isNotNull(), within=["day"]
    )
    return replace_table(history, output_path, ["day"], arranged=True)


def build_feed_histograms(
    messages: DataFrame,
    period: timedelta,
    output_path: str,
    quarantine_path: str,
    buckets: Sequence[aggregates.Buckets],
    ranked_fields: Sequence[str],
    k: int = 10,
    tag_patterns: Sequence[str] = ("*",),
    decoding: DecodingConfig = DecodingConfig(),
) -> Table:
    """Overwrite `output_path` with running bucket counts for each period's top-k tag groups.

    A group is a measurement plus the tags matching `tag_patterns`. If its mean is in the top `k`
    for any of `ranked_fields`, its points are counted for all fields.
    """
    with decoded_points(messages, quarantine_path, decoding) as log:
        points = materialize(series.current_points(log), "current")
    top_points = aggregates.filter_top_groups(
        points, period, ranked_fields, k, tag_patterns
    )
    counts = aggregates.histograms(materialize(top_points, "leading"), period, buckets)
    running_counts = counts.drop("n_bucket", "n_cumulative").withColumnRenamed(
        "n_running", "n_points"
    )
    return replace_table(with_day(running_counts, "period_start"), output_path, ["day"])
