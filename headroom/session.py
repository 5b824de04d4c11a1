"""Spark session configuration."""

from pyspark.sql import SparkSession

# Settings the jobs depend on. They can be changed on a running session.
JOB_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON with duplicate keys is well-formed; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for sessions created by this package.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Use RocksDB because streaming deduplication state quickly outgrows the JVM heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("headroom")
    if master:
        builder = builder.master(master)
    return apply_default_settings(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def apply_default_settings(
    spark: SparkSession, settings: dict = JOB_SETTINGS
) -> SparkSession:
    """Apply ``settings`` without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
