"""Clean vendor feeds and normalize them to standard schemas.

Cleaned rows keep ``row_id`` and ``run_at`` because ingestion order determines which row is stored when
a key has duplicates. Only ``clean_companies`` triggers a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, from_json, lit, when

from tickerloom.functions.dates import utc_day
from tickerloom.functions.numeric import finite, is_finite
from tickerloom.operators.keys import first_per_key, resolve_duplicates, union_by_name
from tickerloom.operators.ratios import RATIOS, feed_ratio, with_derived_metrics
from tickerloom.schemas import (
    ANNUAL,
    COMPANY_KEY,
    LINE_ITEMS,
    MONEY,
    PRICE,
    PRICE_COLUMNS,
    PROFILE_KEYS,
    QUOTED_PRICES,
    STATEMENT_KEY,
    VENDOR_COLUMNS,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown, which would make Spark evaluate it twice."""
    return explode(array(value))


def parse_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Parse the seven company fields into columns, dropping rows whose payload is not a valid JSON object."""

    def parse_wrapped_payload(prefix: str, suffix: str, schema: str) -> Column:
        return from_json(
            concat(lit(prefix), "payload", lit(suffix)), schema, STRICT_JSON_OPTIONS
        )

    # Spark's parser ignores trailing text after a complete value. Wrapping the payload makes that a parse error unless
    # the trailing text closes the wrapper itself, and no text can close both an array and an object wrapper.
    fields = ", ".join(f"{key} string" for key in PROFILE_KEYS.values())
    parsed_array = parse_wrapped_payload(
        '{"profiles":[', "]}", f"profiles array<struct<{fields}>>"
    )
    parsed_object = parse_wrapped_payload(
        '{"profile":', ',"is_whole":true}', "is_whole boolean"
    )
    profiles = when(parsed_object["is_whole"], parsed_array["profiles"])
    df = raw_profiles.select(
        "row_id", "run_at", "ticker", pushdown_barrier(profiles).alias("profiles")
    )
    return df.filter(
        "array_size(profiles) = 1 AND get(profiles, 0) IS NOT NULL"
    ).selectExpr(
        "row_id",
        "run_at",
        "ticker",
        *(f"profiles[0].{key} AS {name}" for name, key in PROFILE_KEYS.items()),
    )


def clean_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Return valid profiles that have a ticker, filling a null website or description with ''."""
    return (
        parse_profiles(raw_profiles)
        .dropna(subset="ticker")
        .fillna("", ["website", "description"])
    )


def clean_companies(raw_profiles: DataFrame) -> DataFrame:
    """Return one company per ticker, using the first valid profile ingested."""
    return first_per_key(clean_profiles(raw_profiles), COMPANY_KEY, "row_id").select(
        "ticker", *PROFILE_KEYS
    )


def distinct_bars_with_close(raw_prices: DataFrame) -> DataFrame:
    """Return the raw bars that have a finite close, with exact duplicates removed."""
    # Adding 0 normalizes -0.0 to 0.0, matching what ``distinct`` does to the rows it processes.
    normalized_floats = {
        name: col(name) + lit(0).cast(dtype)
        for name, dtype in raw_prices.dtypes
        if dtype in ("float", "double")
    }
    bars = raw_prices.filter(is_finite(col("close"))).withColumns(normalized_floats)
    return resolve_duplicates(bars, lambda df: df.distinct(), col("row_id"))


def valid_bar_date() -> Column:
    """Return a raw bar's UTC date if it has a ticker, a finite close and a parseable date; otherwise null."""
    return when(
        col("ticker").isNotNull() & is_finite(col("close")), utc_day(col("date"))
    )


def clean_prices(raw_prices: DataFrame) -> DataFrame:
    """Return valid bars with UTC dates. Falls back to ``close`` if the feed has no ``adj_close`` column."""
    adj_close_column = "adj_close" if "adj_close" in raw_prices.columns else "close"
    return raw_prices.select(
        "row_id",
        "run_at",
        "ticker",
        pushdown_barrier(valid_bar_date()).alias("date"),
        *(finite(col(name)).alias(name) for name in QUOTED_PRICES),
        finite(col(adj_close_column).cast("double")).alias("adj_close"),
        "volume",
    ).filter("date IS NOT NULL")


def union_statement_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """Union feeds with differing schemas. ``feed_rank`` is the index of each row's source feed."""
    df = union_by_name(
        feed.withColumn("feed_rank", lit(rank)) for rank, feed in enumerate(feeds)
    )
    return (
        df
        if "report_period" in df.columns
        else df.withColumn("report_period", lit(ANNUAL))
    )


def map_line_items(
    reports: DataFrame, keep: Sequence[str] = ("row_id", "run_at", "feed_rank")
) -> DataFrame:
    """Map vendor columns to the stored line items, keeping reports with a ticker and a parseable date.

    Each item uses the first of its vendor columns present in the schema, even if the value is null.
    If none is present, the vendor does not report the item and it defaults to 0.
    """
    available_columns = set(reports.columns)

    def resolve_amount(candidates: list[str]) -> Column:
        matches = [name for name in candidates if name in available_columns]
        return finite(col(matches[0]).cast("double")) if matches else lit(0.0)

    return reports.select(
        *keep,
        "ticker",
        pushdown_barrier(utc_day(col("date"))).alias("report_date"),
        col("report_period").alias("period"),
        *(
            resolve_amount(candidates).alias(item)
            for item, candidates in VENDOR_COLUMNS.items()
        ),
    ).filter("ticker IS NOT NULL AND report_date IS NOT NULL")


def clean_statements(feeds: Sequence[DataFrame]) -> DataFrame:
    """Union the statement feeds and map valid reports to line items, without deduplicating."""
    return map_line_items(union_statement_feeds(feeds))


def to_published_statements(statements: DataFrame) -> DataFrame:
    """Add ratios to cleaned statements and select the forty columns used by the dashboards."""
    amount_columns = [item for item in LINE_ITEMS if item != "interest_expense"]
    amount_columns.insert(
        amount_columns.index("total_liabilities"), "non_current_assets"
    )
    return with_derived_metrics(statements, feed_ratio).select(
        *STATEMENT_KEY, *amount_columns, *RATIOS
    )


def to_stored_types(df: DataFrame) -> DataFrame:
    """Cast prices and line items to their storage types, rounding half away from zero. Overflows become null."""
    types = (
        dict.fromkeys(PRICE_COLUMNS, PRICE) | LINE_ITEMS | {"non_current_assets": MONEY}
    )
    return df.withColumns(
        {
            name: col(name).try_cast(types[name].simpleString())
            for name in df.columns
            if name in types
        }
    )
