"""Assign consecutive row numbers within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tickerloom.llm.documents import row_struct
from tickerloom.llm.staging import staged


def with_rank(
    df: DataFrame, rank_col: str, group: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``rank_col``, a zero-based row number within each group, sorted by ``order_by`` ascending, nulls first.

    Rows are range-partitioned evenly, which splits skewed groups and even runs of identical rows. Each partition
    is then offset by the group's row count in preceding partitions. The offset table has one row per partition
    plus one per group and is broadcast, so the number of groups must be bounded.

    ``df`` is scanned twice and ties are broken by input order, so it should be read directly from a table.
    """
    sort_keys = [f"key_{i}" for i in range(len(order_by))]
    keyed = df.select(row_struct(), group, *order_by, monotonically_increasing_id())
    keys = ["group", *sort_keys, "arrival"]
    partitioned = (
        keyed.toDF("row", *keys).repartitionByRange(*keys).sortWithinPartitions(*keys)
    )
    partitioned = staged(
        partitioned.select(
            "row",
            "group",
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("place"),
        ),
        "ranges",
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("group").orderBy("range")
    ) - col("n")
    offsets = (
        partitioned.groupBy("group", "range")
        .agg(count("*").alias("n"), F.min("place").alias("first"))
        .select(
            struct("group", "range").alias("cell"),
            (preceding_count - col("first")).alias("shift"),
        )
    )
    ranked = partitioned.withColumn("cell", struct("group", "range")).join(
        broadcast(offsets), "cell"
    )
    return ranked.select(
        col("row").withField(rank_col, col("place") + col("shift")).alias("row")
    ).select("row.*")
