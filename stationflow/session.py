"""SparkSession configuration for CLI jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Readings compress to a few bytes each, so even small files have enough rows to be worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Buffer a full day of a station's readings in memory to avoid creating a sorter per window partition.
    "spark.sql.windowExec.buffer.in.memory.threshold": "100000",
    # Recording the Python call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own JARs, so a restarted streaming query can safely reuse compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying ``overrides`` on top of `DEFAULT_SETTINGS`.

    The master URL, executor sizing and shuffle partition count are left to the cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(overrides or {})}).getOrCreate()
