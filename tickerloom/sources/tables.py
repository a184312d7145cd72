"""Access to the raw vendor feeds, warehouse tables and settings tables in a data directory."""

import logging
import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DoubleType, StructField, StructType

from tickerloom.schemas import (
    MONTH_PARTITION_EXPR,
    TICKER_BUCKET_EXPR,
    FEEDS,
    OPTIONAL_PRICE_COLUMNS,
    STATEMENT_FEEDS,
    STORED_KEYS,
    TABLES,
)
from tickerloom.sources.csv_inputs import csv_file_name, read_csv_feed, read_csv_table
from tickerloom.sources.filesystem import has_data
from tickerloom.sources.versioned import VersionedTable
from tickerloom.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# Spark fills in EXISTS_DEFAULT for files that lack the column, which distinguishes a missing column from vendor nulls.
_MISSING_COLUMN_SENTINEL = -sys.float_info.max
_ADJUSTED_CLOSE = StructField(
    "adj_close",
    DoubleType(),
    metadata={"EXISTS_DEFAULT": f"{_MISSING_COLUMN_SENTINEL}D"},
)


@dataclass(frozen=True)
class Tables:
    """Catalog of named tables under ``folder``.

    A table is read from ``<name>.parquet`` (a file or directory), falling back to CSV. Once a job has
    written it here, the versioned table ``<name>`` takes precedence. If ``base`` is set, tables not yet
    written here are read from ``base``.
    """

    spark: SparkSession
    folder: str
    base: "Tables | None" = None

    def writing_to(self, out_dir: str | None) -> "Tables":
        """Return an overlay of these tables that writes to ``out_dir``, or to a new directory if it is None."""
        return Tables(
            self.spark,
            resolve_output_folder(self.spark, "warehouse", out_dir),
            base=self,
        )

    def versioned(self, name: str) -> VersionedTable:
        """Return the versioned table that jobs write to for ``name``."""
        partition_expr = (
            MONTH_PARTITION_EXPR if name == "stock_prices" else TICKER_BUCKET_EXPR
        )
        return VersionedTable(
            self.spark,
            f"{self.folder}/{name}",
            TABLES[name],
            partition_expr,
            STORED_KEYS.get(name, ()),
        )

    def read(
        self, name: str, beside: DataFrame | None = None, all_columns: bool = False
    ) -> DataFrame:
        """Read a warehouse or settings table with its declared schema, or every written column if ``all_columns``.

        If ``beside`` is given, a versioned table is pruned to the partitions that could contain its keys.
        """
        table = self.versioned(name)
        if table.exists():
            return table.read(
                None if all_columns else TABLES[name],
                None if beside is None else table.parts_of(beside),
            )
        if self.base is not None:
            return self.base.read(name, beside, all_columns)
        if path := self._only_as_csv(name):
            return read_csv_table(self.spark, path, name)
        return self.spark.read.schema(TABLES[name]).parquet(self._path(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.versioned(name).replace(df)

    def revise(
        self, name: str, incoming: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by ``incoming`` by applying ``merge_fn`` to their existing rows.

        The first write to this directory must cover the whole table.
        """
        table = self.versioned(name)
        table.replace_parts(
            merge_fn(self.read(name, beside=incoming if table.exists() else None))
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Existing rows are copied only on the first write to this directory."""
        table = self.versioned(name)
        table.append(df if table.exists() else self.read(name).unionByName(df))

    def feed(self, name: str) -> DataFrame:
        """Read all rows of a raw feed. If the feed is missing, log a warning and return an empty DataFrame."""
        if path := self._only_as_csv(name):
            return read_csv_feed(self.spark, path, name)
        schema = self._landed_schema(name)
        if schema is None:
            return self.spark.createDataFrame([], FEEDS[name]).limit(0)
        return _with_adjusted_close(
            self.spark.read.schema(schema).parquet(self._path(name)), schema
        )

    def statement_feeds(self) -> list[DataFrame]:
        """Read the annual and quarterly statement feeds."""
        return [self.feed(name) for name in STATEMENT_FEEDS]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed's Parquet files as a streaming DataFrame."""
        schema = self._landed_schema(name) or FEEDS[name]
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source needs a glob to accept a single file or a directory that does not exist yet.
        return _with_adjusted_close(
            reader.parquet(f"{self.folder}/{{{name}.parquet}}"), schema
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _only_as_csv(self, name: str) -> str | None:
        """Return the table's CSV path if it has CSV data but no Parquet data, otherwise None."""
        path = f"{self.folder}/{csv_file_name(name)}"
        return (
            path
            if has_data(self.spark, path) and not has_data(self.spark, self._path(name))
            else None
        )

    def _landed_schema(self, name: str) -> StructType | None:
        """Return the feed's schema, including optional columns found in any file, or None if the feed is missing."""
        path = self._path(name)
        if not has_data(self.spark, path):
            log.warning("Skipping the feed %s: there is nothing at %s.", name, path)
            return None
        if name in STATEMENT_FEEDS:
            return self.spark.read.option("mergeSchema", True).parquet(path).schema
        if name == "raw_prices":
            merged_schema = (
                self.spark.read.option("mergeSchema", True).parquet(path).schema
            )
            optional_fields = (
                merged_schema[column]
                for column in OPTIONAL_PRICE_COLUMNS
                if column in merged_schema.names
            )
            return StructType(
                [
                    *FEEDS[name],
                    *(
                        _ADJUSTED_CLOSE if f.name == "adj_close" else f
                        for f in optional_fields
                    ),
                ]
            )
        return FEEDS[name]


def _with_adjusted_close(feed: DataFrame, schema: StructType) -> DataFrame:
    """Default ``adj_close`` to ``close`` for rows from files that lack the column."""
    if _ADJUSTED_CLOSE not in schema.fields:
        return feed
    adj_close = col("adj_close")
    return feed.withColumn(
        "adj_close",
        when(adj_close == _MISSING_COLUMN_SENTINEL, col("close")).otherwise(adj_close),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse or settings table from ``data_dir``."""
    return Tables(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several warehouse or settings tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
