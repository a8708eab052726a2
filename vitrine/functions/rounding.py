"""Exact rounding of ratios of counts.

Percentages of counts are ratios of integers. Rounding the double quotient can
land on the wrong side of a tie (x.xx5 is rarely a double), so these helpers
round the exact rational value with integer arithmetic and only then turn the
result into a double. They assume |numerator| * 200 * 10^decimals < 2^63.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _floor_div(a: Column, b: Column) -> Column:
    """Floor of a / b for a >= 0 and b > 0, by integer division."""
    return F.call_function("div", a, b)


def _scaled(num: Column, decimals: int) -> Column:
    return num.cast("long") * F.lit(100 * 10 ** decimals)


def percent_half_up(num: Column, den: Column, decimals: int) -> Column:
    """num × 100 / den rounded half up to ``decimals`` places; null when den is 0 or null."""
    a = _scaled(num, decimals)
    b = den.cast("long")
    q = _floor_div(a * 2 + b, b * 2)
    return F.when(b > 0, q / F.lit(float(10 ** decimals)))


def _half_even_quotient(a: Column, b: Column) -> Column:
    mag = F.abs(a)
    q = _floor_div(mag, b)
    r2 = (mag - q * b) * 2
    q = (F.when(r2 > b, q + 1)
         .when((r2 == b) & (F.pmod(q, F.lit(2)) == 1), q + 1)
         .otherwise(q))
    return F.when(a < 0, -q).otherwise(q)


def percent_half_even(num: Column, den: Column, decimals: int) -> Column:
    """num × 100 / den rounded half to even to ``decimals`` places; null when den is 0 or null."""
    a = _scaled(num, decimals)
    b = den.cast("long")
    return F.when(b > 0, _half_even_quotient(a, b) / F.lit(float(10 ** decimals)))


def percent_change_half_even(new: Column, old: Column, decimals: int) -> Column:
    """(new − old) / old × 100 rounded half to even; null when old is null or 0."""
    return percent_half_even(new.cast("long") - old.cast("long"), old, decimals)


def mean_half_up(units_sum: Column, count: Column, decimals: int) -> Column:
    """Mean of values held as integer units of 10^-decimals, rounded half up
    (ties away from zero), as a double; null when count is 0."""
    a = units_sum.cast("long")
    n = count.cast("long")
    q = _floor_div(F.abs(a) * 2 + n, n * 2)
    return F.when(n > 0, F.when(a < 0, -q).otherwise(q) / F.lit(float(10 ** decimals)))
