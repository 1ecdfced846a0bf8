"""SparkSession factory and default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# None of these settings affect query results.
STARTUP_DEFAULTS = {
    # Clean up unreferenced checkpoints during long runs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run unattended, so disable the Spark UI. The event log has the same metrics.
    "spark.ui.enabled": "false",
}
SQL_DEFAULTS = {
    # Streaming state never expires, so use RocksDB to keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": _STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # The JVM does not JIT-compile methods above this size, which codegen can exceed on wide feature rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def create_session(
    app_name: str = "holdback", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` overrides all defaults; ``spark-submit`` overrides the SQL defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
