"""Reader for the documents table, and column expressions shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

WHITE_SPACE = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Return a hashed join key that avoids skew from duplicate texts or ids. Identical rows share a key."""
    return xxhash64(doc_id(), text()).alias("row_key")


def row_struct() -> Column:
    """Pack all input columns into a struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``folds`` equals ``fold``. A null id is in no fold."""
    return coalesce(crc32(doc_id().cast("string")) % folds == fold, lit(False))
