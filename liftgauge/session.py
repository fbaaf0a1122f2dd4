"""Default Spark session configuration. The library also works with any existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive query execution coalesce the partitions of cached aggregates.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile larger methods, which wide cleaning steps can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("liftgauge").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
