"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Settings that must be applied before the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings do not affect results; the library also works with an externally created session.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # By default a stream starts one listing task per file in a batch, up to 10,000 tasks.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "ticklake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and the cluster configuration override `SQL_DEFAULTS`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
