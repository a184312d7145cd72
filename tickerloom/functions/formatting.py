"""Locale-independent display formatting. Numbers are rounded half away from zero.

Nulls propagate, so callers can either apply ``format_nullable`` or omit the phrase.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    format_number,
    lit,
    when,
)
from pyspark.sql.types import DecimalType

from tickerloom.functions.numeric import rounded_quotient

MISSING_PLACEHOLDER = "N/A"

# Compact notation suffixes mapped to their powers of ten.
MAGNITUDES = {"T": 12, "B": 9, "M": 6, "K": 3}


def format_nullable(text: Column) -> Column:
    """Replace null strings with 'N/A'."""
    return coalesce(text, lit(MISSING_PLACEHOLDER))


def concat_text(*parts: str | Column) -> Column:
    """Concatenate string literals and columns, returning null if any column is null."""
    return concat(*(lit(part) if isinstance(part, str) else part for part in parts))


def format_metric_label(metric: str) -> str:
    """Convert a column name to a display label, e.g. 'net_income' to 'Net Income'."""
    return " ".join(word.capitalize() for word in metric.split("_"))


def format_fixed(value: Column, places: int) -> Column:
    """Format a number with fixed decimal places, e.g. '-1234.50'."""
    return value.try_cast(DecimalType(38, places)).cast("string")


def format_thousands(value: Column, places: int = 0) -> Column:
    """Format a number with thousands separators, e.g. '-1,234.50'."""
    return format_number(F.round(value, places), places)


def dollars(value: Column, places: int = 2) -> Column:
    """Format a number as a dollar amount, e.g. '$1,234.50'."""
    return concat_text("$", format_thousands(value, places))


def format_signed(value: Column, places: int) -> Column:
    """Format a number with an explicit sign, e.g. '+4.25'. The sign is taken before rounding, and zero uses '+'."""
    return concat_text(
        when(value < 0, "-").otherwise("+"), format_fixed(F.abs(value), places)
    )


def percent(fraction: Column, places: int = 1) -> Column:
    """Format a fraction as a percentage, e.g. 0.042 as '4.2%'."""
    return concat_text(format_fixed(fraction * 100, places), "%")


def format_signed_percent(percentage: Column, places: int = 1) -> Column:
    """Format a percentage with an explicit sign, e.g. 4.2 as '+4.2%'."""
    return concat_text(format_signed(percentage, places), "%")


def exact_change(new: Column, old: Column) -> Column:
    """Format the percent change between two decimals, rounded from the exact quotient, e.g. '+4.2%'."""
    abs_change_pct = rounded_quotient(
        F.abs(new - old) * 100, F.abs(old), DecimalType(30, 1)
    )
    return concat_text(
        when(new < old, "-").otherwise("+"), abs_change_pct.cast("string"), "%"
    )


def compact(amount: Column) -> Column:
    """Format a decimal amount in compact notation, e.g. '-1.5B'. Magnitudes below 1,000 are rounded to integers."""
    abs_amount = F.abs(amount)
    scaled = [
        when(
            abs_amount >= 10**power,
            concat_text(
                format_fixed(abs_amount * lit(Decimal(1).scaleb(-power)), 1), suffix
            ),
        )
        for suffix, power in MAGNITUDES.items()
    ]
    return concat_text(
        when(amount < 0, "-").otherwise(""),
        coalesce(*scaled, format_fixed(abs_amount, 0)),
    )


def format_month(date_col: Column) -> Column:
    """Format a date as year and month, e.g. '2026-02'."""
    return date_format(date_col, "yyyy-MM")


def format_date(date_col: Column) -> Column:
    """Format a date for display, e.g. 'Feb 5, 2026'."""
    return date_format(date_col, "MMM d, yyyy")
