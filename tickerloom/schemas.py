"""Schemas and keys for the vendor feeds and stored tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(15, 4)
MONEY = DecimalType(20, 2)
PER_SHARE = DecimalType(10, 4)
RATIO = DecimalType(10, 4)

ANNUAL, QUARTERLY = "FY", "Q"

COMPANY_KEY = ["ticker"]
PRICE_KEY = ["ticker", "date"]
STATEMENT_KEY = ["ticker", "report_date", "period"]

QUOTED_PRICES = ["open", "high", "low", "close"]
PRICE_COLUMNS = [*QUOTED_PRICES, "adj_close"]

# Maps each company column to its JSON key in the vendor profile.
PROFILE_KEYS = {
    "name": "longName",
    "sector": "sector",
    "industry": "industry",
    "country": "country",
    "website": "website",
    "description": "longBusinessSummary",
    "currency": "currency",
}

# Maps each statement line item to its candidate vendor columns, in order of preference.
VENDOR_COLUMNS = {
    "revenue": ["total_revenue"],
    "cogs": ["cost_of_revenue"],
    "gross_profit": ["gross_profit"],
    "opex": ["operating_expense", "total_operating_expenses"],
    "operating_income_ebit": ["operating_income"],
    "ebt": ["pretax_income"],
    "net_income": ["net_income"],
    "ebitda": ["ebitda"],
    "basic_eps": ["basic_eps"],
    "diluted_eps": ["diluted_eps"],
    "total_assets": ["total_assets"],
    "current_assets": ["current_assets"],
    "cash_and_equivalents": ["cash_and_cash_equivalents"],
    "accounts_receivable": ["accounts_receivable", "net_receivables", "receivables"],
    "inventory": ["inventory"],
    "total_liabilities": ["total_liabilities_net_minority_interest"],
    "current_liabilities": ["current_liabilities"],
    "accounts_payable": ["accounts_payable"],
    "short_term_debt": ["current_debt"],
    "long_term_debt": ["long_term_debt"],
    "total_equity": ["stockholders_equity"],
    "common_stock": ["common_stock"],
    "retained_earnings": ["retained_earnings"],
    "interest_expense": ["interest_expense"],
}

LINE_ITEMS = {
    item: PER_SHARE if item.endswith("_eps") else MONEY for item in VENDOR_COLUMNS
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _build_feed_schema(**columns: DataType) -> StructType:
    """Build a feed schema with the common columns: row ID (ingestion order), run timestamp and ticker."""
    return _build_schema(
        row_id=LongType(), run_at=TimestampType(), ticker=StringType(), **columns
    )


TABLES = {
    "companies": _build_schema(
        ticker=StringType(),
        **dict.fromkeys(PROFILE_KEYS, StringType()),
        last_updated=TimestampType()
    ),
    "stock_prices": _build_schema(
        ticker=StringType(),
        date=DateType(),
        **dict.fromkeys(PRICE_COLUMNS, PRICE),
        volume=LongType()
    ),
    "financial_statements": _build_schema(
        ticker=StringType(), report_date=DateType(), period=StringType(), **LINE_ITEMS
    ),
    "tracked_tickers": _build_schema(ticker=StringType(), is_bank=BooleanType()),
    "signal_scores": _build_schema(
        row_id=LongType(), ticker=StringType(), date=DateType(), score=DoubleType()
    ),
    "scenario_draws": _build_schema(draw_id=LongType(), z=DoubleType()),
}

# Required columns for each feed.
FEEDS = {
    "raw_profiles": _build_feed_schema(payload=StringType()),
    "raw_prices": _build_feed_schema(
        date=StringType(),
        **dict.fromkeys(QUOTED_PRICES, DoubleType()),
        volume=LongType()
    ),
    "raw_statement_cells": _build_feed_schema(
        **dict.fromkeys(["report_period", "sheet", "label", "date"], StringType()),
        amount=DoubleType()
    ),
    "raw_financials": _build_feed_schema(date=StringType()),
    "raw_financials_quarterly": _build_feed_schema(date=StringType()),
}

# Optional price feed columns, read when present in the source files.
OPTIONAL_PRICE_COLUMNS = ["adj_close", "dividends", "stock_splits"]

# Partition column for raw CSV outputs, derived from ``run_at``.
RUN_FOLDER = "nightly_run"

# Wide feeds with one column per vendor label. When row IDs tie, the feed listed later takes precedence.
STATEMENT_FEEDS = ["raw_financials", "raw_financials_quarterly"]

# Primary keys of the warehouse tables. Parent tables precede the fact tables that reference them.
STORED_KEYS = {
    "companies": COMPANY_KEY,
    "stock_prices": PRICE_KEY,
    "financial_statements": STATEMENT_KEY,
}

# SQL partition expressions for output tables. A nightly batch of bars spans one or two months, and a nightly
# batch of reports and profiles covers only a few tickers.
MONTH_PARTITION_EXPR = "100 * year(date) + month(date)"
TICKER_BUCKET_EXPR = "pmod(hash(ticker), 16)"
