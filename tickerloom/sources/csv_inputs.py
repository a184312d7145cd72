"""Read CSV files written by this library or other tools as an alternative to Parquet tables.

Columns are matched by normalized header name ('Total Revenue' or 'total_revenue'), in any order.
Headers may differ between files of the same table. Values that cannot be cast become null, as do
missing columns.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
    to_json,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tickerloom.functions.dates import from_utc_stamp
from tickerloom.schemas import (
    FEEDS,
    OPTIONAL_PRICE_COLUMNS,
    PROFILE_KEYS,
    RUN_FOLDER,
    STATEMENT_FEEDS,
    TABLES,
)
from tickerloom.sources.text_files import csv_headers, read_csv_as_text

# Number of low bits that monotonically_increasing_id() uses for the row position within a partition.
_POSITION_BITS = 33


def csv_file_name(name: str) -> str:
    """Return the CSV file name for a table or feed. The profiles CSV stores fields as columns, not JSON."""
    return "raw_companies.csv" if name == "raw_profiles" else f"{name}.csv"


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a stored or configuration table from CSV and cast it to its declared schema."""
    dfs = _read_by_header(spark, path, csv_headers(spark, path))
    return _union_parts(
        spark, TABLES[name], [_conform_to_schema(df, TABLES[name]) for df in dfs]
    )


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a feed from CSV, falling back to the file modification time when there is no run timestamp.

    Generated row IDs break timestamp ties by file path, then by position within the file.
    """
    headers = csv_headers(spark, path)
    file_order = pa.table(
        {
            "landed_file": pa.array(list(headers), pa.string()),
            "arrival": range(len(headers)),
        }
    )
    dfs = _read_by_header(spark, path, headers)
    return _union_parts(
        spark, FEEDS[name], [_conform_feed(df, name, file_order, dfs) for df in dfs]
    )


def _conform_feed(
    df: DataFrame, name: str, file_order: pa.Table, feed_dfs: list[DataFrame]
) -> DataFrame:
    defaults = {
        "run_at": F.col("_metadata.file_modification_time"),
        "landed_file": F.col("_metadata.file_path"),
    }
    if RUN_FOLDER in df.columns:
        defaults["run_at"] = from_utc_stamp(F.col(RUN_FOLDER))
    if name == "raw_profiles":
        fields = (
            F.col(column).alias(key)
            for column, key in PROFILE_KEYS.items()
            if column in df.columns
        )
        defaults["payload"] = to_json(struct(*fields))
    if (
        name == "raw_prices"
        and "close" in df.columns
        and any("adj_close" in feed_df.columns for feed_df in feed_dfs)
    ):
        defaults["adj_close"] = F.col("close")
    enriched_df = df.withColumns(
        {
            column: value
            for column, value in defaults.items()
            if column not in df.columns
        }
    )
    if "row_id" not in df.columns:
        enriched_df = (
            enriched_df.withColumn(
                "row_id", monotonically_increasing_id() % (1 << _POSITION_BITS)
            )
            .join(
                broadcast(df.sparkSession.createDataFrame(file_order)),
                "landed_file",
                "left",
            )
            .withColumn(
                "row_id", shiftleft("arrival", _POSITION_BITS) + F.col("row_id")
            )
        )
    if name in STATEMENT_FEEDS:
        extra_columns = [
            column
            for column in df.columns
            if column not in (*FEEDS[name].names, RUN_FOLDER)
        ]
    else:
        extra_columns = [
            column for column in OPTIONAL_PRICE_COLUMNS if column in enriched_df.columns
        ]
    extra_fields = (
        StructField(col, StringType() if col == "report_period" else DoubleType())
        for col in extra_columns
    )
    return _conform_to_schema(enriched_df, StructType([*FEEDS[name], *extra_fields]))


def _read_by_header(
    spark: SparkSession, path: str, headers: dict[str, tuple[str, ...]]
) -> list[DataFrame]:
    """Read one DataFrame per distinct header, since Spark would apply one header to all files by position."""
    uris_by_header: dict[tuple[str, ...], list[str]] = {}
    for uri, header in headers.items():
        uris_by_header.setdefault(header, []).append(uri)
    return [
        read_csv_as_text(spark, path, uris, _normalize_header(header))
        for header, uris in uris_by_header.items()
    ]


def _normalize_header(header: tuple[str, ...]) -> list[str]:
    """Lowercase names and replace spaces with underscores. Append the column index to empty or duplicate names."""
    names = [name.lower().replace(" ", "_") for name in header]
    return [
        name if name and names.index(name) == i else f"{name}_{i}"
        for i, name in enumerate(names)
    ]


def _union_parts(
    spark: SparkSession, schema: StructType, dfs: list[DataFrame]
) -> DataFrame:
    empty_df = spark.createDataFrame([], schema).limit(0)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs, empty_df
    )


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    def cast_field(field: StructField) -> Column:
        value = F.col(f"`{field.name}`") if field.name in df.columns else lit(None)
        if isinstance(field.dataType, LongType):
            # Cast via decimal because tools that store integers as floats write values like '1200.0'.
            value = value.try_cast("decimal(20,0)")
        return value.try_cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, schema))
