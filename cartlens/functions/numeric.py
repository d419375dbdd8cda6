"""Exact rounding for rates and money.

Percentages and averages are rounded half away from zero to two decimals from
the exact fraction. Rounding a double (or a decimal quotient that Spark has
already rounded to six places) can land on the wrong side of a tie, so the
quotient is formed in integer arithmetic: for integers n and d,

    round(n / d) = sign(n) * sign(d) * ((2|n| + |d|) div (2|d|))

Money is summed as decimal(18,2), which Spark keeps exact, and only turned
into a double for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def round_div(n: Column, d: Column) -> Column:
    """Nearest integer to n / d, ties away from zero, as a double.

    n and d must hold whole numbers. NULL when d is NULL or 0, or n is NULL.
    """
    an = F.abs(n).cast(_WHOLE)
    ad = F.abs(d).cast(_WHOLE)
    q = F.call_function("div", an * F.lit(2) + ad, ad * F.lit(2)).cast("double")
    return F.when(d != 0, q * F.signum(n) * F.signum(d))


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to two decimals.

    part and whole are counts (or other whole numbers); NULL when whole is 0.
    """
    return round_div(part.cast(_WHOLE) * F.lit(10000), whole) / F.lit(100.0)


def money_cents(amount: Column) -> Column:
    """A two-decimal amount as a whole number of cents."""
    return (amount * F.lit(100)).cast(_WHOLE)


def money_ratio(amount: Column, count: Column) -> Column:
    """amount / count for a two-decimal amount, rounded half away from zero
    to two decimals. Used for exact means of money."""
    return round_div(money_cents(amount), count) / F.lit(100.0)


def money_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole for two two-decimal amounts, exactly rounded."""
    return round_div(money_cents(part) * F.lit(10000), money_cents(whole)) / F.lit(100.0)


def mean2(total: Column, count: Column) -> Column:
    """Exact mean of whole numbers (total / count), rounded to two decimals."""
    return round_div(total.cast(_WHOLE) * F.lit(100), count) / F.lit(100.0)


def money(amount: Column) -> Column:
    """An exact decimal amount rounded to two decimals, as a double."""
    return F.round(amount, 2).cast("double")
