"""Calendar expressions: month keys, day differences and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``; the time of day is ignored."""
    return F.datediff(F.to_date(end), F.to_date(start))


def years_crossed(as_of: Column, born: Column | str) -> Column:
    """Age as the number of year boundaries between birth and ``as_of``.

    Birthdays are not considered: someone born 2000-12-31 is 20 on 2020-01-01.
    """
    return F.year(as_of) - F.year(born)


def timestamp_ntz(value) -> Column:
    """A zone-less timestamp literal from a Python ``datetime`` (or ISO text),
    independent of the session and Python time zones."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
