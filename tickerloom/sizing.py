"""Scale task counts with input size to keep the data volume per task bounded."""

import math

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.filesystem import input_bytes

# About 250,000 bars, which grow roughly 40x when decompressed and sorted with their indicators.
BYTES_PER_TASK = 4 * 2**20

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def task_count(df: DataFrame, size_factor: int = 1) -> int:
    """Derive a task count from input size, no lower than the configured partitions or default parallelism.

    Each task targets ``size_factor`` times ``spark.tickerloom.bytesPerTask`` bytes of input files.
    """
    spark = df.sparkSession
    partition_counts = (
        int(spark.conf.get(setting, None) or 0) for setting in _PARTITION_SETTINGS
    )
    target_bytes = size_factor * _bytes_per_task(spark)
    return max(
        spark.sparkContext.defaultParallelism,
        *partition_counts,
        math.ceil(input_bytes(df) / target_bytes)
    )


def saturates_cores(df: DataFrame, size_factor: int = 1) -> bool:
    """Return whether each core gets at least ``size_factor`` tasks' worth of input, so no repartition is needed."""
    spark = df.sparkSession
    return input_bytes(
        df
    ) >= spark.sparkContext.defaultParallelism * size_factor * _bytes_per_task(spark)


def _bytes_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.tickerloom.bytesPerTask", None) or BYTES_PER_TASK)
