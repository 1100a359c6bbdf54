"""Ranks, shares and running totals over aggregated rows.

Two kinds of input occur.  Small, bounded group tables (months, states,
categories) are ranked with an ordinary window: the whole table is a few
hundred rows, so one task is right.  Tables that grow with the data (sellers)
use ``global_rank``, which never moves all rows into one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges of global_rank for each unit of the natural logarithm.
RANGES_PER_UNIT = 1000


def rank_desc(value: str, nulls_first: bool = False) -> Column:
    """SQL ``RANK() OVER (ORDER BY value DESC)`` for a small group table:
    1 + number of rows with a strictly greater value; nulls share one rank."""
    order = F.col(value).desc_nulls_first() if nulls_first else F.col(value).desc_nulls_last()
    return F.rank().over(Window.orderBy(order)).cast("int")


def total_over_all(value: str) -> Column:
    """The sum of ``value`` over every row of a small group table."""
    return F.sum(value).over(Window.partitionBy())


def running_total(value: str, order: str) -> Column:
    """Cumulative sum ordered by ``order``; peers with an equal key share a total
    (the SQL default RANGE frame)."""
    w = Window.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(w)


def global_rank(df: DataFrame, value: str, rank_col: str, descending: bool = True,
                nulls_first: bool = False) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows whose numeric ``value`` is strictly greater
    (or smaller, ascending); equal values share a rank, gaps follow; nulls share
    one rank placed last (or first).  Equals ``F.rank()`` over an unpartitioned
    window, computed without one, and lazily.

    Plan: count rows per distinct value (so a value held by a third of all rows
    becomes one row), put the values into ranges by sign and magnitude, count
    rows per range, and add to each value the rows of all earlier ranges plus
    the earlier values of its own range.  A range follows from the value alone,
    in steps of about a thousandth, so there are at most some tens of thousands
    of them, however many rows there are.
    """
    v = F.col(value)
    number = v.cast("double")
    magnitude = F.signum(number) * F.floor(F.log1p(F.abs(number)) * RANGES_PER_UNIT)
    direction = -1 if descending else 1
    edge = F.lit(float("-inf") if nulls_first else float("inf"))
    ranged = (df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_range", F.coalesce(magnitude * direction, edge)))
    offsets = ranged.groupBy("_range").agg(F.sum("_rows").alias("_range_rows")).select(
        "_range",
        F.coalesce(F.sum("_range_rows").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"))
    order = v.desc() if descending else v.asc()
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (ranged
              .withColumn("_earlier", F.coalesce(F.sum("_rows").over(within), F.lit(0)))
              .join(offsets, "_range")
              .select(v.alias("_value"),
                      (F.lit(1) + F.col("_offset") + F.col("_earlier")).cast("int").alias(rank_col)))
    return (df.join(ranked, v.eqNullSafe(F.col("_value")), "inner").drop("_value"))
