"""Numeric helpers: exact money sums, rounding modes and the normal tail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as an exact decimal so totals do not depend on row order or partitioning.
MONEY_TYPE = "decimal(28,6)"


def money(c: Column) -> Column:
    return c.cast(MONEY_TYPE)


def money_sum(c: Column) -> Column:
    """Exact, order-independent sum of a money column, returned as a double (NULL if no values)."""
    return F.sum(money(c)).cast("double")


def money_mean(c: Column) -> Column:
    """Mean of a money column computed from its exact sum."""
    return F.try_divide(F.sum(money(c)).cast("double"), F.count(c))


def round_half_away(c: Column, digits: int) -> Column:
    """Round halves away from zero on the decimal text of the value (SQL ROUND)."""
    return F.round(c, digits)


def percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """``part`` per hundred of ``whole``, halves rounded away from zero; NULL when ``whole`` is 0.

    Multiplying before dividing keeps halves exact: 23 of 160 is 14.375 and becomes 14.38.
    """
    return round_half_away(F.try_divide(part * 100.0, whole), digits)


def round_half_even(c: Column, digits: int) -> Column:
    """Scale by 10^digits, round halves to even, scale back (NumPy/pandas rounding)."""
    scale = float(10**digits)
    return F.rint(c * scale) / scale


# Abramowitz and Stegun (1964), formula 26.2.17: upper normal tail from the density
# and a fifth-degree polynomial in u = 1 / (1 + P * |z|). Absolute error below 7.5e-8.
_AS_P = 0.2316419
_AS_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided tail probability 2 * P(Z > |z|) of a standard normal."""
    a = F.abs(z)
    u = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * a)
    poly = F.lit(0.0)
    for b in reversed(_AS_B):
        poly = (poly + F.lit(b)) * u
    density = F.exp(-a * a / 2.0) / F.lit((2.0 * 3.141592653589793) ** 0.5)
    return F.lit(2.0) * density * poly
