"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "curbline") -> SparkSession:
    """Return the active session, or create one.

    Master, memory and shuffle partitions are left to ``spark-submit``. Results do not depend on these settings, the
    time zone or ANSI mode, so callers can use their own session. It should also set ``SPARK_SETTINGS``: otherwise,
    Spark processes a skewed key of a shuffle join in a single task whenever the next step groups by that key.
    """
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name)
        .config(map=SPARK_SETTINGS)
        .getOrCreate()
    )
