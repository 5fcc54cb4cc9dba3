"""Spark session setup."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Configuration for sessions created by the library.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression significantly slows plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark's default INT96 timestamps have no statistics, so time filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# These settings never affect results, so user-provided values take precedence.
TUNING_CONF = {
    # JVM case mappings are sufficient for lowercasing and avoid loading ICU tables per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Let AQE adapt the partition count of cached data to its size, as it does for any shuffle.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streaming jobs keep state for every key they have seen, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each of the many small state stores preallocates megabytes of disk it never uses.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Set an existing session's time zone to UTC and apply ``TUNING_CONF`` for any unset keys."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``conf`` or spark-submit."""
    builder = SparkSession.builder.appName("threadmood")
    return configure(builder.config(map={**STARTUP_CONF, **(conf or {})}).getOrCreate())


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the same SparkContext and configuration, applying ``overrides``."""
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(key) != value:
            # Spark rejects changes to application-level settings, which both sessions share anyway.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session
