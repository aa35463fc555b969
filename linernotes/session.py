"""A Spark session configured for these jobs. Any other session works as well."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Lookups and aggregates are checkpointed often; clean up their files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression costs more than many small stages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No session adds its own artifacts, and isolation slows down compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state holds every message id and line-up, which is too much to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or start a session. The master and ``spark.checkpoint.dir`` come from the cluster."""
    builder = SparkSession.builder.appName("linernotes")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
