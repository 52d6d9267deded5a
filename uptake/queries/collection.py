"""Queries that fetch HTTP snapshots, extract their counters and publish them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, size

from uptake.operators import collectors, messages, rankings, reshape, targets
from uptake.plans import collect, polling, refresh
from uptake.queries.settings import RUN_TIME
from uptake.schemas import SERIES
from uptake.sources.feed import Feed
from uptake.sources.filesystem import scratch_folder
from uptake.sources.http import ReplayTransport
from uptake.sources.inputs import Inputs


def _run_collector(
    spark: SparkSession, data_dir: str, collector: collectors.Collector
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, collector.source)
    run = collect.collect(
        inputs, RUN_TIME, out / "feed", out / "quarantine", [collector.source]
    )
    return collectors.to_observations(run.outcomes, collector)


def _accepted_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return collectors.filter_accepted(
        collectors.extract_outcomes(inputs.snapshots, inputs.targets)
    )


def _placeholder_token(server: str) -> str:
    """Return a placeholder token, since offline requests never reach a server."""
    return "offline"


def image_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pulls and stars of each container image."""
    return _run_collector(spark, data_dir, collectors.IMAGES)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the downloads of each virtual machine box, extracted from its owner's listing."""
    return _run_collector(spark, data_dir, collectors.BOXES)


def repo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forks, open issues, stars and subscribers of each code repository."""
    return _run_collector(spark, data_dir, collectors.REPOSITORIES)


def community_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each forum's member count and, unless fuzzed by the source, active user count."""
    return _run_collector(spark, data_dir, collectors.COMMUNITIES)


def chat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the user counts of each chat server."""
    return _run_collector(spark, data_dir, collectors.CHATS)


def ranking_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the popularity rank and hits of each tracked OS."""
    return _run_collector(spark, data_dir, collectors.RANKINGS)


def assign_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a destination topic to each valid snapshot."""
    return _accepted_snapshots(spark, data_dir).select(
        "snapshot_id", "target_id", "source", "topic"
    )


def encode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid snapshot's counters and timestamp as a JSON payload."""
    encoded = messages.encode_payloads(_accepted_snapshots(spark, data_dir))
    return encoded.select("snapshot_id", "payload")


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all collectors in a single run and return the published messages."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "publish")
    collect.collect(inputs, RUN_TIME, out / "feed", out / "quarantine")
    return messages.with_members(Feed(spark, out / "feed").read()).select(
        "target_id",
        "snapshot_id",
        "topic",
        messages.event_time().alias("ts"),
        size(messages.numeric_fields()).alias("n_counters"),
        "payload",
    )


def collect_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from snapshots through the feed into an empty store."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "end-to-end")
    store = collect.collect_to_store(
        inputs, RUN_TIME, out / "feed", out / "store", out / "rejects"
    )
    return store.select(*SERIES, "field", "value", "ts", "n_writes")


def reject_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine snapshots that yield no counters and return them with a rejection reason."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "screening")
    outcomes = collect.screen_snapshots(
        inputs.snapshots, inputs.targets, out / "quarantine"
    )
    return collectors.filter_rejected(outcomes).drop("body")


def fetch_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each target offline by replaying its latest snapshot, and store the responses."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "fetch")
    transport = ReplayTransport(inputs.snapshots)
    snapshots = refresh.fetch_snapshots(
        inputs.targets,
        inputs.endpoints,
        transport,
        out / "answers",
        RUN_TIME,
        token_for=_placeholder_token,
    )
    body_bytes = octet_length("body").cast("bigint").alias("body_bytes")
    return snapshots.select(
        "target_id", "url", "status", body_bytes, "error", "fetched_at"
    )


def poll_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll all targets offline and report each outcome. Servers on custom ports get no token."""
    inputs = Inputs(spark, data_dir)
    out = scratch_folder(spark, "poll")
    return polling.poll(
        inputs.targets,
        inputs.countme,
        ReplayTransport(inputs.snapshots),
        RUN_TIME,
        out / "feed",
        out / "snapshots",
        out / "quarantine",
        inputs.endpoints,
        token_for=lambda server: None if ":" in server else _placeholder_token(server),
    )


def stale_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the targets whose snapshot is missing, empty or more than a day old."""
    inputs = Inputs(spark, data_dir)
    return targets.stale_targets(inputs.targets, inputs.snapshots, RUN_TIME)


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch outcomes by source and day to detect outages and rate limiting."""
    inputs = Inputs(spark, data_dir)
    return targets.fetch_health(inputs.snapshots, inputs.targets)


def ranking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full popularity ranking from every fetched page."""
    inputs = Inputs(spark, data_dir)
    return rankings.ranking_rows(inputs.snapshots, inputs.targets).drop("fetched_at")


def ranking_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day rank change of each ranked OS."""
    inputs = Inputs(spark, data_dir)
    return rankings.ranking_movers(
        rankings.ranking_rows(inputs.snapshots, inputs.targets)
    )


def unpivot_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot repository and chat observations into one row per counter."""
    inputs = Inputs(spark, data_dir)
    selected = (collectors.REPOSITORIES, collectors.CHATS)
    outcomes = collectors.extract_outcomes(inputs.snapshots, inputs.targets, selected)
    counters = [name for collector in selected for name in collector.counters.values()]
    wide = collectors.to_observations(outcomes, *selected).drop("target_id")
    return reshape.unpivot_fields(wide, counters)
