"""Merge rules for the three stored tables.

Companies keep their initial values except for name and description, existing bars are never
overwritten, and a restated report replaces the existing one. Applying a feed is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, lit, struct, when

from tickerloom.operators.keys import first_per_key, last_per_key, union_by_name
from tickerloom.schemas import PRICE_KEY, STATEMENT_KEY, TABLES

# The company columns that a later profile overwrites.
UPDATE_COLUMNS = ["name", "description", "last_updated"]


def upsert_companies(companies: DataFrame, profiles: DataFrame) -> DataFrame:
    """Upsert cleaned profiles into ``companies`` in run order, using each ticker's first profile per run.

    The result also includes ``first_seen`` and ``last_seen``: the feed positions that supplied the
    insert-only and updatable columns, or null (which sorts first) for previously stored values.
    Passing them back in makes the result independent of how the feed is batched.
    """
    columns = TABLES["companies"].names
    insert_only_cols = [
        name for name in columns if name not in ("ticker", *UPDATE_COLUMNS)
    ]
    source = profiles.withColumns(
        {
            "last_updated": col("run_at"),
            "first_seen": struct("run_at", "row_id"),
            "last_seen": struct("run_at", bitwise_not("row_id").alias("earliness")),
        }
    )
    merged = (
        union_by_name([companies, source])
        .groupBy("ticker")
        .agg(
            F.min(struct("first_seen", *insert_only_cols)).alias("inserted"),
            F.max(struct("last_seen", *UPDATE_COLUMNS)).alias("refreshed"),
        )
    )
    return merged.select("ticker", "inserted.*", "refreshed.*").select(
        *columns, "first_seen", "last_seen"
    )


def first_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate cleaned bars by ticker and date, keeping the first ingested."""
    return first_per_key(bars, PRICE_KEY, "row_id")


def ingestion_order() -> Column:
    """Return the sort key that puts cleaned reports in ingestion order across statement feeds."""
    return struct("row_id", "feed_rank")


def last_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate cleaned reports by key, keeping the last ingested and the row count as ``deliveries``."""
    valid_reports = reports.filter("period IS NOT NULL")
    return last_per_key(
        valid_reports, STATEMENT_KEY, ingestion_order(), deliveries=count("*")
    )


def filter_new_rows(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``source`` rows whose key is not in ``target``."""
    return source.join(target.select(*key), list(key), "left_anti")


def upsert_by_key(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing rows with a matching key and inserting the rest."""
    return filter_new_rows(target, source, key).unionByName(
        source.select(*target.columns)
    )


def with_merge_outcome(
    source: DataFrame, target: DataFrame, key: Sequence[str], companies: DataFrame
) -> DataFrame:
    """Label source rows (unique by key) as 'rejected' (unknown company), 'matched' (in target) or 'inserted'."""
    outcome = (
        when(col("has_company").isNull(), "rejected")
        .when(col("is_stored"), "matched")
        .otherwise("inserted")
    )
    return (
        source.join(
            target.select(*key, lit(True).alias("is_stored")), list(key), "left"
        )
        .join(
            companies.select("ticker", lit(True).alias("has_company")), "ticker", "left"
        )
        .select(*source.columns, outcome.alias("outcome"))
    )
