"""SparkSession factories for the CLI. Library callers can pass in their own session instead."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _create_session_builder() -> SparkSession.Builder:
    return (
        SparkSession.builder.appName("tableferry")
        # A migration runs dozens of small queries, which overflow the default codegen cache of 100 entries.
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def get_configured_session() -> SparkSession:
    """Get or create a session using the master and resources from spark-submit or Spark's defaults."""
    return _create_session_builder().getOrCreate()


def get_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session sized for ``cores`` threads."""
    return (
        _create_session_builder()
        .master(f"local[{cores}]")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        # On small tables, class loader isolation, plan strings and call site capture cost more than processing rows.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
