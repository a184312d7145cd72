"""Probability distributions that Spark SQL lacks, implemented as native column expressions."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, lit, when

# Abramowitz and Stegun (1964), formula 26.2.17, for the upper tail of the normal distribution.
TAIL_SCALE = 0.2316419
TAIL_COEFFICIENTS = (
    0.0,
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)


def _polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    *lower_coeffs, leading_coeff = coefficients
    return reduce(
        lambda acc, coeff: acc * x + coeff, reversed(lower_coeffs), lit(leading_coeff)
    )


def normal_cdf(z: Column) -> Column:
    """Return P(Z <= z) for a standard normal Z, accurate to within 1e-7."""
    density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
    tail = density * _polynomial(1 / (1 + TAIL_SCALE * F.abs(z)), TAIL_COEFFICIENTS)
    return when(z < 0, tail).otherwise(1 - tail)


def chi_squared_tail(statistic: Column, dof: int) -> Column:
    """Return P(X > statistic) for a chi-squared X, using a finite sum that requires even degrees of freedom."""
    if dof % 2:
        raise ValueError(f"The degrees of freedom must be even, not {dof}.")
    half_stat = statistic / 2
    tail = exp(-half_stat) * _polynomial(
        half_stat, [1 / math.factorial(power) for power in range(dof // 2)]
    )
    return when(statistic.isNotNull(), least(tail, lit(1.0)))
