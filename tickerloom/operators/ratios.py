"""The thirteen financial statement ratios.

Ratios use period-end balances, and quarterly ratios are not annualised. A null operand
or a zero divisor gives null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, try_divide

from tickerloom.functions.numeric import finite, money_ratio, rounded_quotient
from tickerloom.schemas import RATIO

# Numerator and denominator of the liquidity, solvency, profitability and efficiency ratios.
RATIOS = {
    "current_ratio": ("current_assets", "current_liabilities"),
    "quick_ratio": ("current_assets - inventory", "current_liabilities"),
    "cash_ratio": ("cash_and_equivalents", "current_liabilities"),
    "debt_to_equity": ("total_liabilities", "total_equity"),
    "debt_ratio": ("total_liabilities", "total_assets"),
    "interest_coverage_ratio": ("operating_income_ebit", "interest_expense"),
    "roa": ("net_income", "total_assets"),
    "roe": ("net_income", "total_equity"),
    "gross_margin": ("gross_profit", "revenue"),
    "net_margin": ("net_income", "revenue"),
    "asset_turnover": ("revenue", "total_assets"),
    "inventory_turnover": ("cogs", "inventory"),
    "receivables_turnover": ("revenue", "accounts_receivable"),
}


def feed_ratio(name: str) -> Column:
    """Compute the named ratio from the vendor's raw double-typed line items."""
    return finite(try_divide(*map(expr, RATIOS[name])))


def unrounded_ratio(name: str) -> Column:
    """Compute the named ratio from stored line items, as a double."""
    return money_ratio(*map(expr, RATIOS[name]))


def stored_ratio(name: str) -> Column:
    """Compute the named ratio from stored line items, rounded to four decimals for reports; null on overflow."""
    return rounded_quotient(*map(expr, RATIOS[name]), RATIO)


def with_derived_metrics(
    statements: DataFrame, ratio_fn: Callable[[str], Column]
) -> DataFrame:
    """Add ``non_current_assets`` and all ratios, using one of the three functions above as ``ratio_fn``."""
    derived_cols = {"non_current_assets": finite(expr("total_assets - current_assets"))}
    return statements.withColumns(
        derived_cols | {name: ratio_fn(name) for name in RATIOS}
    )
