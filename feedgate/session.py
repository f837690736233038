"""Spark session setup for the CLI. Library functions accept any session."""

from pyspark.sql import SparkSession

# Use RocksDB because streams that must not drop late events accumulate more state than fits in the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RECOMMENDED_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    # Split skewed join partitions even if that adds a shuffle before the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a call site for every expression makes wide suites several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "feedgate") -> SparkSession:
    """Get or create a session with the recommended settings. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
