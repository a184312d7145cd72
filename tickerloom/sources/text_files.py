"""CSV and JSON outputs for dashboards and spreadsheets. Each output is a directory of part files."""

import csv
import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    split_part,
    struct,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tickerloom.sources.filesystem import matching_paths

# Quotes are doubled rather than backslash-escaped. Whitespace and line breaks inside values are preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable, so each file must be small enough for a single task.
RECORDS_PER_FILE = 2_000_000

# A Unicode non-character. Spark reads an unquoted empty field as null regardless of nullValue.
_NULL_SENTINEL = "\ufdd0"


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    values: Collection[str] = (),
) -> None:
    """Overwrite a CSV output, writing a header row and nulls as empty fields.

    With ``partition_by``, use dynamic partition overwrite. Partitions listed in ``values`` are always
    overwritten, with a header-only file if they receive no rows.
    """
    writer = rows.write.options(**CSV_DIALECT, maxRecordsPerFile=RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "DYNAMIC"
        )
    partition_dirs = [f"{path}/{partition_by}={value}" for value in values]
    files_before = {
        directory: matching_paths(rows.sparkSession, f"{directory}/part-*")
        for directory in partition_dirs
    }
    writer.csv(path, mode="overwrite")
    for directory, files in files_before.items():
        # Each write generates new file names, so an unchanged listing means the partition received no rows.
        if matching_paths(rows.sparkSession, f"{directory}/part-*") == files:
            write_csv(rows.limit(0), directory)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, empty_as_null: bool = True
) -> DataFrame:
    """Read a CSV output with a header row. Empty fields and values that fail to parse become null.

    Empty strings are written as a pair of quotes and are preserved if ``empty_as_null`` is False.
    """
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine=True, mode="PERMISSIVE"
    )
    return reader.csv(path, nullValue="" if empty_as_null else _NULL_SENTINEL)


def csv_headers(spark: SparkSession, path: str) -> dict[str, tuple[str, ...]]:
    """Map the URI of each CSV file at ``path`` to its column names, in ascending order of modification time."""

    def parse_header(uri: str, first_line: str) -> tuple[str, ...]:
        if first_line.count('"') % 2:
            # An unclosed quote means the header spans multiple lines.
            return tuple(_text_reader(spark).csv(_escape_glob(uri)).columns)
        return tuple(next(csv.reader([first_line])))

    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    first_lines = (
        lines.select(
            "value", "_metadata.*", monotonically_increasing_id().alias("line")
        )
        .groupBy(unix_micros("file_modification_time"), "file_path")
        .agg(
            min_by("value", when(trim("value") != "", col("line"))).alias("first_line")
        )
        .filter("first_line IS NOT NULL")
    )
    return {
        uri: parse_header(uri, first_line)
        for _, uri, first_line in sorted(first_lines.collect())
    }


def read_csv_as_text(
    spark: SparkSession, path: str, uris: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read the given CSV files under ``path`` into string ``columns``. Expects headers and accepts any line ending."""
    reader = _text_reader(spark).schema(
        StructType([StructField(name, StringType()) for name in columns])
    )
    if matching_paths(spark, f"{path}/*=*"):
        reader = reader.option("basePath", path)
    return reader.csv(list(map(_escape_glob, uris)))


def _text_reader(spark: SparkSession) -> DataFrameReader:
    dialect = {
        option: value for option, value in CSV_DIALECT.items() if option != "lineSep"
    }
    return spark.read.options(**dialect, multiLine=True, nullValue=_NULL_SENTINEL)


def _escape_glob(uri: str) -> str:
    """Decode a file URI and escape glob metacharacters so it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def publish_csv(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    values: Collection[str] = (),
) -> DataFrame:
    """Write a CSV output and read it back, so the result matches the files exactly."""
    write_csv(rows, path, partition_by, values)
    return read_csv(rows.sparkSession, path, rows.schema, empty_as_null=False)


def output_sort_key() -> Column:
    """Return a sort key that restores write order. Apply it directly to the result of ``read_csv``."""
    file_name = col("_metadata.file_name")
    part_number = split_part(file_name, lit("-"), lit(2)).cast("int")
    return struct(
        part_number.alias("part"),
        file_name.alias("file"),
        monotonically_increasing_id().alias("record"),
    )


def write_json(records: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 JSON Lines output."""
    records.write.json(path, mode="overwrite", encoding="UTF-8", ignoreNullFields=False)
