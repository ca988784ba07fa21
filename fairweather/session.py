"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # A run generates more classes than the default cache size of 100, and streams reuse them in every micro-batch.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Capturing the Python call site costs ten JVM calls per expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("fairweather").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
