"""SparkSession configuration tuned for these jobs.

Results do not depend on these settings: the jobs work with any session, in any time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming state retains every click event, so use RocksDB to keep it off the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count for progress metrics adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row can hold megabytes of image data, so use smaller batches than the default.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    # Pack page files into partitions by actual size rather than the default 4 MB open cost per file.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **STATE_STORE_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One micro-batch runs more plans than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Values in `settings` override `DEFAULT_SETTINGS`."""
    builder = SparkSession.builder.appName("docketry").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
