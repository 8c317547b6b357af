"""SparkSession setup for the CLI and tests. Jobs also accept any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load runs more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Without `local_cores`, the master is set by spark-submit."""
    options = dict(_DEFAULTS)
    if local_cores:
        options["spark.master"] = f"local[{local_cores}]"
        options["spark.sql.shuffle.partitions"] = str(local_cores)
    options.update(config or {})
    return SparkSession.builder.appName("idloom").config(map=options).getOrCreate()
