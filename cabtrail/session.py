"""SparkSession factory and default configuration."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # A micro-batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing a Python call site for every Column would dominate small micro-batch runtimes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "cabtrail", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The default settings affect performance, not results."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )
