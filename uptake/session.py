"""Spark session configuration that the jobs depend on."""

from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import uptake

# Required for correctness: overflow raises, dates use UTC and the last duplicate JSON key wins.
REQUIRED_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance and memory, so cluster or user settings take precedence.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# In local mode, task overhead is low and listing directories on the driver is faster than
# launching a parallel listing job.
PREFERRED_LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session for this library and return it.

    The few Python helpers that run inside tasks are pickled by value, so the package does not
    have to be installed on the executors.
    """
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    defaults = dict(PREFERRED_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        defaults |= PREFERRED_LOCAL_SETTINGS
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    cloudpickle.register_pickle_by_value(uptake)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one given to spark-submit."""
    builder = SparkSession.builder.appName("uptake").config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=dict(settings or {})).getOrCreate())
