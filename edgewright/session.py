"""SparkSession setup for the CLI. Every job can also run in a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed joins even if a downstream aggregation then requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark 4.1 may plan for a union to preserve its inputs' partitioning, then lose it at runtime.
    "spark.sql.unionOutputPartitioning": "false",
    # Let identical stages in iterative jobs reuse one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    app_name: str = "edgewright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with `settings` overriding all other configuration."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
