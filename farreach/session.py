"""SparkSession builder with the library's recommended defaults. Any other session works too."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column operation slows down building wide expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "farreach", extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Set the master and resources through ``spark-submit`` or ``extra_conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (extra_conf or {}))
        .getOrCreate()
    )
