"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

from pacemark.settings import Settings


def open_session(settings: Settings, app_name: str = "pacemark") -> SparkSession:
    """Get or create a session with a profile's Spark config. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings.spark))
        .getOrCreate()
    )
