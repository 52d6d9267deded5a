"""The full popularity ranking, including systems that no target tracks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, posexplode, struct, when

from uptake.functions.periods import to_utc_date
from uptake.operators.collectors import (
    RANKINGS,
    select_source_snapshots,
    with_ranking_entries,
)


def ranking_rows(snapshots: DataFrame, targets: DataFrame) -> DataFrame:
    """Explode fetched ranking pages into one row per entry; `pos` is the 1-based page position."""
    pages = with_ranking_entries(select_source_snapshots(snapshots, targets, RANKINGS))
    entries = posexplode("entries").alias("index", "entry")
    return pages.select("snapshot_id", "fetched_at", entries).select(
        "snapshot_id", "fetched_at", (col("index") + 1).alias("pos"), "entry.*"
    )


def ranking_movers(entries: DataFrame) -> DataFrame:
    """Return each name's daily rank and hits, with their day-over-day changes.

    Values come from the day's latest page that lists the name. `rank_gain` is positive when the
    rank improves. Entries with a null `rank` or `hits` are dropped.
    """
    latest_entry = F.max(
        struct(
            "fetched_at",
            "snapshot_id",
            (-col("pos")).alias("earliness"),
            "rank",
            "hits",
        )
    )
    daily_ranks = (
        entries.dropna(subset=["rank", "hits"])
        .groupBy("name", to_utc_date("fetched_at").alias("day"))
        .agg(latest_entry.alias("latest"))
        .select("name", "day", "latest.rank", "latest.hits")
    )
    window = Window.partitionBy("name").orderBy("day")
    is_next_day = datediff("day", lag("day").over(window)) == 1
    return daily_ranks.withColumns(
        {
            "rank_gain": when(is_next_day, lag("rank").over(window) - col("rank")),
            "hits_change": when(is_next_day, col("hits") - lag("hits").over(window)),
        }
    )
