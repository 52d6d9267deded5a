"""Queries on the message feed: full ingestion, individual ingestion steps and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode

from uptake.functions.periods import DAY
from uptake.functions.topics import SUBSCRIPTIONS, Subscription
from uptake.operators import feed_audit, messages, series
from uptake.operators.aggregates import Buckets
from uptake.plans import archive, history, ingest, maintenance
from uptake.queries.settings import HISTOGRAM_BOUNDS
from uptake.schemas import MESSAGE_COLUMNS, SERIES
from uptake.sources.filesystem import scratch_folder
from uptake.sources.inputs import Inputs


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route, validate and decode the feed into tagged points, and store them."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "ingest")
    return ingest.ingest(inputs.messages, out / "store", out / "quarantine").points()


def upsert_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the store at field level and return each point's merge outcome."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "upsert")
    store = maintenance.load_points(inputs.points, out / "store")
    existing = store.points()
    written = ingest.merge_backlog(inputs.messages, out / "store", out / "quarantine")
    return series.preview_merge(existing, store.log(written))


def aggregate_top_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cumulative histograms for each day's top ten orgs by pulls and by stars."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "condense")
    buckets = [
        Buckets("usage", (1000, 100_000, 10_000_000)),
        Buckets("social", HISTOGRAM_BOUNDS, ("open_issues", "subscribers")),
    ]
    counts = history.build_feed_histograms(
        inputs.messages,
        DAY,
        out / "counts",
        out / "quarantine",
        buckets,
        ranked_fields=("pulls", "stars"),
        tag_patterns=("p*", "o*"),
    )
    return counts.read().select(*SERIES, "field", "day", "le", "n_points")


def reject_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that yield no points, recording the rejection reason."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "rejects")
    return (
        ingest.quarantine_messages(inputs.messages, out / "messages")
        .read()
        .drop("received_at")
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined messages, also subscribing to usage topics with one extra level."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "recovery")
    ingest.quarantine_messages(inputs.messages, out / "messages")
    lenient = Subscription(
        "stats/usage/+/+/+/+", "usage", ("platform", "org", "image", None)
    )
    decoding = messages.DecodingConfig(subscriptions=(*SUBSCRIPTIONS, lenient))
    return ingest.replay_quarantine(
        spark, out / "messages", out / "store", decoding
    ).points()


def export_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each metric in the feed as a line of text, including its topic."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "export")
    return archive.export_lines(inputs.messages, out / "lines")


def filter_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to messages on subscribed topics."""
    return messages.filter_subscribed(Inputs(spark, data_dir).messages).select(
        *MESSAGE_COLUMNS
    )


def route_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each message on a subscribed topic to its measurement."""
    return messages.filter_subscribed(Inputs(spark, data_dir).messages).select(
        "seq", "topic", "measurement"
    )


def decode_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numeric members of each JSON payload as fields."""
    parsed = messages.with_members(Inputs(spark, data_dir).messages)
    return parsed.select(
        "seq", explode(messages.numeric_fields()).alias("field", "value")
    )


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's event time from its payload, or null if missing or invalid."""
    parsed = messages.with_members(Inputs(spark, data_dir).messages)
    return parsed.select("seq", messages.event_time().alias("ts"))


def _load_metrics(
    spark: SparkSession, data_dir: str, decoding: messages.DecodingConfig
) -> DataFrame:
    decoded = messages.decode(Inputs(spark, data_dir).messages, decoding)
    return messages.select_stored_metrics(
        messages.filter_accepted(decoded), decoding
    ).drop("fields")


def static_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every metric with the ingesting host and a constant environment."""
    return _load_metrics(spark, data_dir, messages.DecodingConfig(tags={"env": "prod"}))


def filter_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter metrics to the `usage` measurement."""
    return _load_metrics(
        spark, data_dir, messages.DecodingConfig(stored_measurements=["usage"])
    )


def exclude_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count metrics per series, with the topic excluded from the series key."""
    metrics = _load_metrics(spark, data_dir, messages.DecodingConfig())
    return metrics.groupBy(*SERIES).agg(count("*").alias("n_metrics"))


def topic_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each topic with the measurement and tags it maps to."""
    return feed_audit.topic_catalog(Inputs(spark, data_dir).messages)


def payload_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON members and types observed in published payloads."""
    return feed_audit.member_catalog(Inputs(spark, data_dir).messages)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery latency, redeliveries and out-of-order arrival per topic."""
    return feed_audit.delivery_audit(Inputs(spark, data_dir).messages)


def series_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics that overwrite each other because missing tags give them the same series key."""
    return feed_audit.series_collisions(Inputs(spark, data_dir).messages)


def approx_frequent_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topics that account for at least 1% of the feed."""
    return feed_audit.find_frequent_topics(
        Inputs(spark, data_dir).messages, min_share=0.01
    )
