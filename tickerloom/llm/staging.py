"""Materialize the corpus operators' intermediate tables, which can be as large as the corpus."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickerloom.workspace import resolve_output_folder

Stage = Callable[[DataFrame, str], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the cluster's shared storage and return a DataFrame that reads them back.

    Staging truncates the lineage, so losing an executor only requires recomputing the current step. Spark is also
    configured to clean up the step's shuffle files immediately. Staging an aggregate enables skew join optimization
    for joins against it, which Spark applies only when both sides are plain shuffles.
    """
    return _write_and_read(rows, resolve_output_folder(rows.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``staged`` that writes to a temporary directory, which is deleted on exit."""
    scratch_dir = resolve_output_folder(spark, "scratch")
    counter = itertools.count()
    try:
        yield lambda rows, purpose: _write_and_read(
            rows, f"{scratch_dir}/{next(counter)}-{purpose}"
        )
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
