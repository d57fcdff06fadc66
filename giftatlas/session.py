"""SparkSession factory with defaults tuned for these jobs. Every job also accepts a user-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs plan many similar stages: cache their generated code and skip detailed plans for the Spark UI.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("giftatlas").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
