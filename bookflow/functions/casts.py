"""Lenient parsing, range validation and exact rounding of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def lenient_int(col: Column) -> Column:
    """Text read as a 32-bit float, truncated toward zero: ``34.9`` gives 34.

    Unreadable, NaN, infinite and out-of-INT values give NULL. Spark's numeric casts ignore
    outer white space and accept ``nan``/``inf`` in any case.
    """
    f = col.try_cast("float")
    ok = f.isNotNull() & ~F.isnan(f) & (f >= F.lit(float(INT_MIN))) & (f < F.lit(float(INT_MAX) + 1.0))
    return F.when(ok, f.try_cast("int"))


def null_invalid(col: Column, lo: int | None = None, hi: int | None = None, sentinels=()) -> Column:
    """Keep values within ``[lo, hi]`` (inclusive) and not among ``sentinels``; NULL otherwise."""
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (col >= lo)
    if hi is not None:
        ok = ok & (col <= hi)
    if sentinels:
        ok = ok & ~col.isin(*sentinels)
    return F.when(ok, col)


def flag_outside(col: Column, lo: int, hi: int) -> Column:
    """1 when the value lies below ``lo`` or above ``hi``, else 0 (NULL gives 0)."""
    return F.when((col < lo) | (col > hi), F.lit(1)).otherwise(F.lit(0))


def round_half_up_mean(total: Column, n: Column, digits: int = 2) -> Column:
    """Exact mean ``total / n`` of a non-negative integer sum, rounded half up to ``digits``.

    Computed as ``floor((2·10^d·total + n) / (2n)) / 10^d`` in 64-bit integers, so no
    binary floating-point error can move a value across a rounding boundary.
    """
    scale = 10**digits
    numer = total.cast("long") * F.lit(2 * scale) + n.cast("long")
    denom = n.cast("long") * F.lit(2)
    quotient = (numer - F.pmod(numer, denom)) / denom
    return quotient / F.lit(float(scale))


def years_since(year: Column, as_of_year: int) -> Column:
    """Whole years from ``year`` to the load year; NULL stays NULL."""
    return F.lit(as_of_year).cast("bigint") - year
