"""Versioned, partitioned Parquet tables with atomic writes.

Each write creates a version directory named ``<version>-<mode>``, with a subdirectory per non-empty partition.
A version is committed only once Spark writes its ``_SUCCESS`` marker, so readers never see a partial write.
Cleanup of superseded directories is left to the storage retention policy, because running queries may still
be reading them.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tickerloom.sources.filesystem import matching_paths

# Write modes: full overwrite, dynamic partition overwrite and append.
WHOLE, PARTS, ADDED = "whole", "parts", "added"


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table under ``folder``. Concurrent writers are not supported.

    ``part`` is a SQL expression for a row's integer partition value. Files are sorted by ``order`` to enable
    data skipping. ``declared`` is the default schema when there is no data to read.
    """

    spark: SparkSession
    folder: str
    declared: StructType
    part: str = "0"
    order: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._finished_writes())

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values for the rows in ``df``."""
        return {
            partition for (partition,) in df.selectExpr(self.part).distinct().collect()
        }

    def read(
        self, schema: StructType | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``parts``. Without ``schema``, merge the file schemas."""
        paths = self._live_folders()
        if parts is not None:
            partition_names = {f"part={partition}" for partition in parts}
            paths = [
                path for path in paths if path.rpartition("/")[2] in partition_names
            ]
        if not paths:
            return self.spark.createDataFrame([], schema or self.declared).limit(0)
        reader = (
            self.spark.read.schema(schema)
            if schema
            else self.spark.read.option("mergeSchema", True)
        )
        return reader.parquet(*paths)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, WHOLE)

    def replace_parts(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write(df, PARTS)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without rewriting existing data."""
        self._write(df, ADDED)

    def _write(self, df: DataFrame, mode: str) -> None:
        version = max(
            (int(name.split("-")[0]) + 1 for name in self._finished_writes()), default=0
        )
        partitioned = df.withColumn("part", expr(self.part)).hint("rebalance", "part")
        writer = partitioned.sortWithinPartitions(
            "part", *self.order
        ).write.partitionBy("part")
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.option("partitionOverwriteMode", "STATIC").parquet(
            f"{self.folder}/{version:08d}-{mode}", "overwrite"
        )

    def _finished_writes(self) -> list[str]:
        """Return the directory names of committed versions, newest first."""
        markers = matching_paths(self.spark, f"{self.folder}/[0-9]*-*/_SUCCESS")
        names = sorted((marker.split("/")[-2] for marker in markers), reverse=True)
        if not all(name.endswith((WHOLE, PARTS, ADDED)) for name in names):
            raise ValueError(
                f"{self.folder} has the unpartitioned layout of version 0.1; load it into a new folder."
            )
        return names

    def _live_folders(self) -> list[str]:
        """Return the partition directories that make up the current snapshot."""
        active_paths, overwritten = [], set()
        for name in self._finished_writes():
            paths = matching_paths(self.spark, f"{self.folder}/{name}/part=*")
            path_by_partition = {path.rpartition("/")[2]: path for path in paths}
            active_paths += [
                path
                for partition, path in path_by_partition.items()
                if partition not in overwritten
            ]
            if name.endswith(WHOLE):
                break
            if name.endswith(PARTS):
                overwritten.update(path_by_partition)
        return active_paths
