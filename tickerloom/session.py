"""SparkSession builder tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tables are partitioned by month or bucket. Listing so few partitions is faster on the driver than in a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # The JVM does not JIT-compile larger methods, so wide statement projections run faster when split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The larger jobs generate several hundred classes and would thrash the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is left to spark-submit."""
    builder = SparkSession.builder.appName("tickerloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
