"""Feed audit reports: topic and payload catalogs, delivery quality and series collisions."""

from datetime import timedelta
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    map_keys,
    max_by,
    spark_partition_id,
    when,
)

from uptake.functions import strict_json
from uptake.functions.periods import HOUR, seconds_between, to_whole_seconds
from uptake.operators.distribution import (
    join_lookup,
    materialize,
    with_quantile_blocks,
    with_running_aggregate,
)
from uptake.operators.messages import (
    filter_accepted,
    decode,
    message_digest,
    route,
    filter_subscribed,
    with_members,
)
from uptake.schemas import TOPIC_TAGS

# Block width, in seconds, for the cumulative count over each topic's distinct lags.
LAG_BLOCK_SECONDS = 2**16

# Number of intermediate groups that topic sketches are merged into before the final merge.
SKETCH_GROUPS = 64


def topic_catalog(messages: DataFrame) -> DataFrame:
    """Return each distinct topic with its message count and route: tagged, untagged or dropped."""
    topics = route(messages.groupBy("topic").agg(count("*").alias("n_messages")))
    outcome = (
        when(col("measurement").isNull(), "dropped")
        .when(coalesce(*TOPIC_TAGS).isNull(), "untagged")
        .otherwise("tagged")
    )
    return topics.select(
        "topic", outcome.alias("route"), "measurement", *TOPIC_TAGS, "n_messages"
    )


def member_catalog(messages: DataFrame) -> DataFrame:
    """Summarize the top-level payload members and their JSON types for each measurement."""
    members = with_members(filter_subscribed(messages)).select(
        "measurement", "topic", "received_at", explode("members").alias("name", "value")
    )
    json_type = strict_json.json_type(col("value")).alias("json_type")
    return members.groupBy("measurement", "name", json_type).agg(
        count("*").alias("n_messages"),
        count_distinct("topic").alias("n_topics"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def delivery_audit(messages: DataFrame, late_after: timedelta = HOUR) -> DataFrame:
    """Report lag and redelivered, out-of-order and late counts for each topic's accepted messages.

    To avoid sorting an entire topic, ordering is checked in blocks of `seq` and the median is
    computed from the counts of distinct lags.
    """
    deliveries = filter_accepted(decode(messages)).select(
        "topic",
        "seq",
        "ts",
        seconds_between("ts", "received_at").alias("lag"),
        message_digest().alias("digest"),
    )
    deliveries = materialize(deliveries, "deliveries")
    with_prior_max_ts = with_running_aggregate(
        with_quantile_blocks(deliveries, "seq"),
        "newest",
        F.max,
        greatest,
        "ts",
        "topic",
        "seq",
    )
    counts = with_prior_max_ts.groupBy("topic").agg(
        count("*").alias("n_messages"),
        (count("*") - count_distinct("digest")).alias("n_redelivered"),
        count_if(col("ts") < col("newest")).alias("n_out_of_order"),
        count_if(col("lag") > to_whole_seconds(late_after)).alias("n_late"),
        F.max("lag").alias("max_lag"),
    )
    return counts.join(_median_lags(deliveries), "topic").select(
        "topic",
        "n_messages",
        "n_redelivered",
        "n_out_of_order",
        "n_late",
        "median_lag",
        "max_lag",
    )


def _median_lags(deliveries: DataFrame) -> DataFrame:
    """Compute exact medians by averaging the one or two lags at each topic's cumulative midpoint."""
    lag_counts = materialize(deliveries.groupBy("topic", "lag").count(), "lags")
    bucketed = lag_counts.withColumn("block", floor(col("lag") / LAG_BLOCK_SECONDS))
    cumulative = with_running_aggregate(
        bucketed, "below", F.sum, add, "count", "topic", "lag"
    ).fillna(0, "below")
    midpoints = lag_counts.groupBy("topic").agg((F.sum("count") / 2).alias("half"))
    return (
        join_lookup(cumulative, midpoints, "topic", "lag")
        .where(col("half").between(col("below"), col("below") + col("count")))
        .groupBy("topic")
        .agg(avg("lag").alias("median_lag"))
    )


def series_collisions(messages: DataFrame) -> DataFrame:
    """Count the point keys each untagged topic writes, and how many collide or are overwritten.

    All untagged topics of a measurement map to the same series. Writes to the same field and
    timestamp of that series collide, and the last write wins.
    """
    untagged = filter_subscribed(messages).where(coalesce(*TOPIC_TAGS).isNull())
    point_key = ["measurement", "field", "ts"]
    writes = (
        filter_accepted(decode(untagged.select(*messages.columns)))
        .withColumn("field", explode(map_keys("fields")))
        .groupBy(*point_key, "topic")
        .agg(F.max("seq").alias("seq"))
    )
    writes = materialize(writes, "untagged-writes")
    last_writer_counts = (
        writes.groupBy(*point_key)
        .agg(max_by("topic", "seq").alias("topic"), count("*").alias("n_writers"))
        .groupBy("topic")
        .agg(
            count("*").alias("n_won"), count_if(col("n_writers") == 1).alias("n_alone")
        )
    )
    return (
        writes.groupBy("topic", "measurement")
        .agg(count("*").alias("n_slots"))
        .join(last_writer_counts, "topic", "left")
        .fillna(0)
        .select(
            "topic",
            "measurement",
            "n_slots",
            (col("n_slots") - col("n_alone")).alias("n_shared"),
            (col("n_slots") - col("n_won")).alias("n_lost"),
        )
    )


def find_frequent_topics(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return topics that account for at least `min_share` of all messages, with estimated counts.

    Topic cardinality is unbounded, so topics are counted in fixed-size frequent-item sketches
    rather than shuffled. A k-item sketch has an error below 3.5/k of the total, and k is chosen to
    keep that within a fifth of `min_share`. No topic at or above that share is missed, and none
    below half of it is reported.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, got {min_share}")
    sketch_size = lit(int(20 / min_share))
    sketches = messages.groupBy(spark_partition_id() % SKETCH_GROUPS).agg(
        call_function("approx_top_k_accumulate", col("topic"), sketch_size).alias(
            "sketch"
        ),
        count("*").alias("n_total"),
    )
    # Spark cannot merge zero sketches, so group by a constant to return no rows for empty input.
    merged = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("n_total").alias("n_total"),
    )
    top_topics = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_share))
    )
    counts = merged.select(inline(top_topics).alias("topic", "n_messages"), "n_total")
    return counts.where(col("n_messages") >= 0.75 * min_share * col("n_total"))
