"""Checkpointing and staging of intermediate results on shared storage, so they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_SETUP_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tickerloom-")
            )
        return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, purpose: str, out_dir: str | None = None
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return out_dir or f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def staged(rows: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Stage ``rows`` as Parquet. Prefer this to ``checkpoint`` for large results when readers need only a subset."""
    return materialize_parquet(
        rows, resolve_output_folder(rows.sparkSession, purpose), partition_by
    )
