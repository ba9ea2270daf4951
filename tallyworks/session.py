"""SparkSession configuration for the CLI. The jobs work with any session."""

from pyspark.sql import SparkSession


def session_builder() -> SparkSession.Builder:
    """Return a builder with the project defaults. Master, memory and partitions are left to the cluster config."""
    return (
        SparkSession.builder.appName("tallyworks")
        # Recording the Python call site of every column makes plans several times slower to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
