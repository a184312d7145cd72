"""Data quality checks and profiling for the raw feeds and stored tables."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    first,
    inline,
    isnan,
    last,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from tickerloom.functions.dates import utc_day
from tickerloom.functions.numeric import is_finite
from tickerloom.functions.windows import expanding_window, unbounded_window
from tickerloom.operators.cleaning import (
    pushdown_barrier,
    parse_profiles,
    union_statement_feeds,
    valid_bar_date,
)
from tickerloom.operators.keys import labelled, last_per_key, union_by_name
from tickerloom.schemas import (
    LINE_ITEMS,
    MONEY,
    PRICE,
    PRICE_KEY,
    PROFILE_KEYS,
    QUOTED_PRICES,
)

# Maximum length, in characters, of each company text column in the database.
TEXT_LIMITS = {
    "name": 255,
    "sector": 100,
    "industry": 100,
    "country": 100,
    "website": 255,
    "currency": 10,
}

# Theta sketches of 2^14 entries are exact up to that count and have a standard error of 0.8% beyond it.
SKETCH_SIZE_LOG2 = 14


def profile_violations(raw_profiles: DataFrame) -> DataFrame:
    """Find profile fields that exceed their column's length limit, reported by vendor field name."""
    excess_cols = [
        expr(f"length({name}) - {limit} AS {PROFILE_KEYS[name]}")
        for name, limit in TEXT_LIMITS.items()
    ]
    unpivoted = parse_profiles(raw_profiles).unpivot(
        ["row_id", "ticker"], excess_cols, "column_name", "excess"
    )
    return _select_violations(unpivoted.filter("excess > 0"), lit("too_long"))


def price_violations(raw_prices: DataFrame) -> DataFrame:
    """Find quoted prices that do not fit the stored decimal type."""
    return _numeric_violations(raw_prices, dict.fromkeys(QUOTED_PRICES, PRICE))


def statement_violations(feed: DataFrame) -> DataFrame:
    """Find amounts in a wide statement feed that do not fit their stored decimal types."""
    amount_cols = [name for name, dtype in feed.dtypes if dtype == "double"]
    return _numeric_violations(
        feed, {name: LINE_ITEMS.get(name, MONEY) for name in amount_cols}
    )


def _numeric_violations(
    feed: DataFrame, column_types: Mapping[str, DecimalType]
) -> DataFrame:
    def get_overflow_threshold(dtype: DecimalType) -> Decimal:
        return 10 ** (dtype.precision - dtype.scale) - Decimal("0.5").scaleb(
            -dtype.scale
        )

    columns_sql = ", ".join(f"`{name}`" for name in column_types)
    limits_sql = ", ".join(
        f"{get_overflow_threshold(dtype)}D" for dtype in column_types.values()
    )
    invalid_values = (
        feed.selectExpr(
            "row_id",
            "ticker",
            f"posexplode(cast(array({columns_sql}) AS array<double>)) AS (place, x)",
        )
        .filter(f"abs(x) >= array({limits_sql})[place]")
        .withColumn(
            "column_name", lit(list(column_types)).cast("array<string>")[col("place")]
        )
    )
    reason = (
        when(is_finite(col("x")), "overflow")
        .when(isnan("x"), "nan")
        .otherwise("infinite")
    )
    return _select_violations(invalid_values, reason)


def _select_violations(df: DataFrame, reason: Column) -> DataFrame:
    return df.select(
        "row_id", "column_name", "ticker", reason.alias("reason")
    ).distinct()


def row_keys(table_name: str, df: DataFrame) -> DataFrame:
    """Select the table's key columns (ticker, day and period, as applicable), dropping keys that contain nulls."""
    day = pushdown_barrier(utc_day(col("date"))).alias("day")
    if table_name == "raw_profiles":
        keys = df.select("ticker")
    elif table_name == "raw_prices":
        keys = df.select("ticker", day)
    elif table_name == "stock_prices":
        keys = df.selectExpr("ticker", "date AS day")
    elif table_name == "financial_statements":
        keys = df.selectExpr("ticker", "report_date AS day", "period")
    else:
        keys = union_statement_feeds([df]).select(
            "ticker", day, col("report_period").alias("period")
        )
    return keys.dropna()


def key_violations(tables: Mapping[str, DataFrame], companies: DataFrame) -> DataFrame:
    """Find duplicate keys within each table, and orphaned fact keys whose ticker is not in ``companies``."""
    keys = union_by_name(
        labelled(row_keys(name, df), source_table=name) for name, df in tables.items()
    )
    key_parts = [name for name in ("day", "period") if name in keys.columns]
    key_counts = keys.groupBy(*keys.columns).agg(count("*").alias("row_count"))
    return (
        key_counts.join(
            companies.select("ticker", lit(True).alias("has_company")), "ticker", "left"
        )
        .select(
            "source_table",
            "ticker",
            concat_ws("|", *key_parts).alias("key_text"),
            "row_count",
            expr("row_count > 1 AS is_duplicate"),
            expr("has_company IS NULL AND source_table != 'raw_profiles' AS is_orphan"),
        )
        .filter("is_duplicate OR is_orphan")
    )


def profile_feed(raw_prices: DataFrame) -> DataFrame:
    """Profile each nightly price download: row counts, date range and approximate distinct tickers and bars.

    Only sketches are shuffled, and their estimates are unaffected by row order or duplicates.
    """

    def estimate_distinct(*columns: str) -> Column:
        key_hash = when(col("day").isNotNull(), xxhash64(*columns))
        return theta_sketch_estimate(theta_sketch_agg(key_hash, SKETCH_SIZE_LOG2))

    bar_dates = raw_prices.select("run_at", "ticker", valid_bar_date().alias("day"))
    return bar_dates.groupBy("run_at").agg(
        count("*").alias("row_count"),
        count("day").alias("usable_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        estimate_distinct("ticker").alias("ticker_estimate"),
        estimate_distinct("ticker", "day").alias("bar_estimate"),
    )


def profile_panel(prices: DataFrame) -> DataFrame:
    """Return null counts per column, along with the panel's dimensions, ticker count and date range."""
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            (count("*") - count(name)).alias("null_count"),
        )
        for name in prices.columns
    ]
    totals = prices.agg(
        array(*null_counts).alias("nulls"),
        count("*").alias("row_count"),
        lit(len(null_counts)).alias("column_count"),
        count_distinct("ticker").alias("ticker_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return totals.select(inline("nulls"), *totals.columns[1:])


def panel_balance(prices: DataFrame) -> DataFrame:
    """Compare each ticker's row count with the longest series and flag whether the panel is balanced."""
    coverage = prices.groupBy("ticker").agg(
        count("*").alias("bar_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    lengths = coverage.agg(
        struct(
            F.min("bar_count").alias("shortest"), F.max("bar_count").alias("longest")
        )
    )
    return coverage.withColumn("lengths", lengths.scalar()).selectExpr(
        *coverage.columns,
        "lengths.longest - bar_count AS bars_short",
        "lengths.shortest = lengths.longest AS is_balanced",
    )


def fill_gaps(
    df: DataFrame, columns: Sequence[str], causal: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill nulls per ticker, then backfill, then default to 0.

    Each column in ``causal`` also gets a ``_causal`` copy with no look-ahead. Only leading nulls need
    backfilling, and they take the series' first non-null value, so both fills share one sort.
    """
    expanding = expanding_window()
    unbounded = unbounded_window()
    ffill_cols = {
        f"{name}_carried": last(name, True).over(expanding)
        for name in dict.fromkeys([*columns, *causal])
    }
    bfill_cols = {
        f"{name}_opening": first(name, True).over(unbounded) for name in columns
    }
    return df.withColumns(ffill_cols | bfill_cols).selectExpr(
        *(
            (
                f"coalesce({name}_carried, {name}_opening, 0) AS {name}"
                if name in columns
                else name
            )
            for name in df.columns
        ),
        *(f"coalesce({name}_carried, 0) AS {name}_causal" for name in causal),
    )


def reconcile_prices(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Reconcile each ticker's stored dates and closes against the vendor's latest cleaned bars.

    A close counts as restated if the difference exceeds the rounding tolerance: 0.0001 plus a millionth of the stored
    close. ``median_ratio`` is the vendor-to-stored ratio on restated rows, so a two-for-one split shows as 0.5.
    """
    source = last_per_key(
        downloaded.selectExpr(*PRICE_KEY, "row_id", "close AS theirs"),
        PRICE_KEY,
        "row_id",
    )
    target = stored.selectExpr(*PRICE_KEY, "true AS is_stored", "double(close) AS ours")
    is_comparable = "ours > 0 AND theirs > 0"
    restated_filter = (
        f"FILTER (WHERE {is_comparable} AND abs(theirs - ours) > 1e-4 + ours / 1e6)"
    )
    agg_exprs = [
        "count_if(theirs IS NULL) AS stored_only",
        "count_if(is_stored IS NULL) AS vendor_only",
        "count_if(is_stored AND theirs IS NOT NULL) AS shared",
        f"count_if({is_comparable}) AS compared",
        f"count(*) {restated_filter} AS restated",
        f"min(date) {restated_filter} AS first_restated",
        f"max(date) {restated_filter} AS last_restated",
        f"median(try_divide(theirs, ours)) {restated_filter} AS median_ratio",
    ]
    return (
        target.join(source, PRICE_KEY, "full")
        .groupBy("ticker")
        .agg(*map(expr, agg_exprs))
    )


def ticker_totals(prices: DataFrame, statements: DataFrame) -> DataFrame:
    """Compute control totals per ticker, to verify that a copy or merge did not drop or duplicate rows."""
    facts = union_by_name(
        [
            prices.selectExpr("ticker", "1 AS bar", "date", "close"),
            statements.selectExpr("ticker", "1 AS report", "revenue"),
        ]
    )
    return facts.groupBy("ticker").agg(
        count("bar").alias("bar_count"),
        F.max("date").alias("last_date"),
        F.sum("close").alias("close_sum"),
        count("report").alias("report_count"),
        F.sum("revenue").alias("revenue_sum"),
    )


def with_ticker_totals(
    companies: DataFrame, prices: DataFrame, statements: DataFrame, how: str
) -> DataFrame:
    """Join companies to their control totals ('left' or 'full'), filling missing counts with 0."""
    joined = companies.join(ticker_totals(prices, statements), "ticker", how)
    return joined.fillna(0, ["bar_count", "report_count"])
