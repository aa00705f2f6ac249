"""Spark session setup for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete a checkpoint once no DataFrame in this application references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs milliseconds per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving master and resource settings to ``spark-submit``."""
    builder = SparkSession.builder.appName("tagtide")
    return builder.config(map=DEFAULTS | (settings or {})).getOrCreate()
