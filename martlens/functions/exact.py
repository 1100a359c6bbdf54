"""Exact decimal arithmetic for money, shares and means.

Spark's decimal division keeps six fractional digits, so rounding its result
again to two places can be off by one unit when the exact quotient lies just
below a half (``1.004999996 -> 1.005000 -> 1.01``).  ``half_up_ratio`` avoids the
double rounding: it forms the integer quotient and remainder exactly and
rounds once, half away from zero, like SQL ``ROUND``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(numer: Column | str, denom: Column | str, places: int = 2) -> Column:
    """``numer / denom`` rounded half away from zero to ``places`` decimals.

    Both inputs must be decimal or integral columns.  The result is
    ``decimal(38, places)``; it is null when either input is null or the
    denominator is zero.
    """
    n, d = _col(numer), _col(denom)
    scaled = F.abs(n) * F.lit(10 ** places)
    div = F.abs(d)
    rem = scaled % div
    whole = ((scaled - rem) / div).cast(WIDE)
    rounded = whole + F.when(rem * 2 >= div, F.lit(1)).otherwise(F.lit(0))
    signed = F.when((n < 0) != (d < 0), -rounded).otherwise(rounded)
    value = (signed.cast(WIDE) / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    return F.when(d != 0, value)


def money(c: Column | str) -> Column:
    """A sum or amount presented as ``decimal(38,2)``."""
    return _col(c).cast("decimal(38,2)")


def percent_of(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``100 * part / whole``, exact, half-up; null when ``whole`` is zero."""
    return half_up_ratio(_col(part) * F.lit(100), whole, places)
