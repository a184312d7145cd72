"""Numeric helpers that preserve exact ties and return null for undefined results."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, lit, try_divide, when
from pyspark.sql.types import DecimalType

TICKS_PER_UNIT = 10_000
SESSIONS_PER_YEAR = 252
RISK_FREE_RATE = 0.03

# Added to the denominator of indicators that must stay defined over a constant window.
EPSILON = 1e-10


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def to_ticks(price: Column) -> Column:
    """Convert a stored price to integer ticks of 0.0001, so sums and comparisons are exact."""
    return (price * TICKS_PER_UNIT).cast("long")


def money_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two stored amounts as a double, or null if the denominator is zero.

    Dividing whole cents rounds only once, so equal fractions produce identical doubles and tie in rankings.
    """
    return try_divide(
        (numerator * 100).cast("double"), (denominator * 100).cast("double")
    )


def rounded_quotient(
    numerator: Column, denominator: Column, result_type: DecimalType
) -> Column:
    """Divide two decimals, rounding half away from zero. Return null on division by zero or overflow.

    Spark's decimal division also rounds, so a quotient just below a midpoint can be rounded up twice.
    Multiplying back by the denominator is exact and detects this double rounding.
    """
    ulp = Decimal(1).scaleb(-result_type.scale)
    rounded = try_divide(numerator, denominator).try_cast(result_type.simpleString())
    has_rounding_error = (F.abs(rounded) - ulp / 2) * F.abs(denominator) > F.abs(
        numerator
    )
    correction = when(
        has_rounding_error, when(rounded > 0, ulp).otherwise(-ulp)
    ).otherwise(0)
    return (rounded - correction).cast(result_type.simpleString())


def relative_change(new: Column, old: Column) -> Column:
    """Return (new - old) / |old| as a double, or null if old is 0. A smaller loss counts as a positive change."""
    return try_divide((new - old).cast("double"), F.abs(old).cast("double"))


def percent_change(new: Column, old: Column) -> Column:
    """Return ``relative_change`` as a percentage."""
    return relative_change(new, old) * 100


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, or null if the array is empty."""
    total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
    return try_divide(total, array_size(values))
