"""Data checks run after a load: row counts, exact repeats and broken references.

Each check returns one small row per table or reference, computed by
distributed aggregations; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per table: its label and ``row_count`` (all rows, repeats and
    all-null rows included)."""
    return _union([df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                   .select(F.lit(name).alias(label), "row_count")
                   for name, df in tables.items()])


def repeated_rows(df: DataFrame) -> DataFrame:
    """``row_count``, ``distinct_rows`` (nulls equal to nulls) and
    ``repeated_rows`` of one table, from a single grouping on all columns.
    Heavily repeated rows are combined map-side before the shuffle."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (groups.agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.col("distinct_rows").cast("bigint").alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows")))


def duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``repeated_rows`` for every table, one row each."""
    return _union([repeated_rows(df).select(F.lit(name).alias("table_name"), "row_count",
                                            "distinct_rows", "repeated_rows")
                   for name, df in tables.items()])


REF_OK, REF_NULL, REF_ORPHAN = "ok", "null_key", "orphan"


def flag_references(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                    flag: str = "ref_status") -> DataFrame:
    """Every child row, kept, with ``flag`` set to ``ok``, ``null_key`` or
    ``orphan`` (a non-null value equal to no parent value).  The parent side
    is reduced to its distinct keys first, so repeated parents do not fan out
    the child; a hot child key is left to adaptive skew-join splitting."""
    keys = (parent.where(F.col(parent_column).isNotNull())
            .select(F.col(parent_column).alias("_parent_key")).distinct()
            .withColumn("_found", F.lit(True)))
    joined = child.join(keys, child[column] == keys["_parent_key"], "left")
    status = (F.when(F.col(column).isNull(), REF_NULL)
              .when(F.col("_found").isNull(), REF_ORPHAN).otherwise(REF_OK))
    return joined.withColumn(flag, status).drop("_parent_key", "_found")


def reference_report(name: str, child: DataFrame, column: str, parent: DataFrame,
                     parent_column: str) -> DataFrame:
    """Child rows, null keys and orphan rows of one reference.  Child rows are
    first counted per key (a hot key becomes one row map-side), each key is
    flagged against the parent, and the counts are summed per flag."""
    per_key = child.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    flagged = flag_references(per_key, column, parent, parent_column)
    rows = F.col("_rows")
    return flagged.agg(
        F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("ref_status") == REF_NULL, rows)), F.lit(0))
        .cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("ref_status") == REF_ORPHAN, rows)), F.lit(0))
        .cast("bigint").alias("orphan_rows"),
    ).select(F.lit(name).alias("reference"), "child_rows", "null_keys", "orphan_rows")
