"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to broadcast by runtime size and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One micro-batch or iteration compiles more than the default 100 classes, and the next reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources are configured by ``spark-submit``."""
    config = {**SPARK_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName("casario").config(map=config).getOrCreate()
