"""Pre-load data quality checks and price panel profiling for research."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import cleaning, quality
from tickerloom.operators.keys import labelled, union_by_name
from tickerloom.schemas import PRICE_COLUMNS, STATEMENT_FEEDS
from tickerloom.sources.tables import Tables, read_table


def storage_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed value that does not fit its target column type, with the reason."""
    tables = Tables(spark, data_dir)
    checks = {
        "raw_profiles": quality.profile_violations,
        "raw_prices": quality.price_violations,
        **dict.fromkeys(STATEMENT_FEEDS, quality.statement_violations),
    }
    return union_by_name(
        labelled(check(tables.feed(name)), source_table=name)
        for name, check in checks.items()
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and orphan facts (no matching company) in the feeds and stored tables."""
    tables = Tables(spark, data_dir)
    feeds = {
        name: tables.feed(name)
        for name in ("raw_profiles", "raw_prices", *STATEMENT_FEEDS)
    }
    fact_tables = {
        name: tables.read(name) for name in ("stock_prices", "financial_statements")
    }
    return quality.key_violations(feeds | fact_tables, tables.read("companies"))


def feed_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each nightly price download, with approximate distinct counts of tickers and bars."""
    return quality.profile_feed(Tables(spark, data_dir).feed("raw_prices"))


def reconcile_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price histories made stale by splits, dividends or corrections, since stored bars are never updated."""
    tables = Tables(spark, data_dir)
    return quality.reconcile_prices(
        tables.read("stock_prices"), cleaning.clean_prices(tables.feed("raw_prices"))
    )


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price panel's size, date range and null count per column."""
    return quality.profile_panel(read_table(spark, data_dir, "stock_prices"))


def panel_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all tickers have the same bar count and report each ticker's shortfall."""
    return quality.panel_balance(read_table(spark, data_dir, "stock_prices"))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill and back-fill nulls in the price panel, adding three causal columns without look-ahead."""
    prices = read_table(spark, data_dir, "stock_prices")
    return quality.fill_gaps(
        prices, [*PRICE_COLUMNS, "volume"], causal=["open", "close", "volume"]
    )
