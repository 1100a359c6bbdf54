"""Storage reports over stored tables: sizes, files and the cost of a scan.

All reports derive from ``footer_scan``; they compare layouts of one table
(sort key, codec, compaction) by what is stored and what a filter must read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators.footers import footer_scan


def _per_file(footers: DataFrame, *keys: str) -> DataFrame:
    return footers.groupBy(*keys, "file").agg(F.max("file_rows").alias("file_rows"),
                                             F.max("footer_bytes").alias("footer_bytes"))


def table_size(spark: SparkSession, tables: dict[str, str | DataFrame]) -> DataFrame:
    """Per table: stored (compressed) and raw (uncompressed) bytes of its column
    chunks and bytes of its file footers."""
    f = footer_scan(spark, tables)
    chunks = f.groupBy("table").agg(F.coalesce(F.sum("compressed"), F.lit(0)).alias("compressed"),
                                    F.coalesce(F.sum("uncompressed"), F.lit(0)).alias("uncompressed"))
    footers = _per_file(f, "table").groupBy("table").agg(F.sum("footer_bytes").alias("footer_bytes"))
    return chunks.join(footers, "table").select(
        "table", F.col("compressed").cast("bigint"), F.col("uncompressed").cast("bigint"),
        F.col("footer_bytes").cast("bigint"))


def column_size(spark: SparkSession, table: str | DataFrame) -> DataFrame:
    """Per column of one table: stored and raw bytes, largest first."""
    f = footer_scan(spark, {"t": table}).where(F.col("column").isNotNull())
    return (f.groupBy(F.col("column").alias("name"))
            .agg(F.sum("compressed").cast("bigint").alias("compressed_col"),
                 F.sum("uncompressed").cast("bigint").alias("uncompressed_col"))
            .orderBy(F.col("compressed_col").desc(), "name"))


def file_counts(spark: SparkSession, tables: dict[str, str | DataFrame]) -> DataFrame:
    """Per table: live data files (empty ones included) and stored rows."""
    per_file = _per_file(footer_scan(spark, tables), "table")
    return per_file.groupBy("table").agg(F.count(F.lit(1)).cast("bigint").alias("parts"),
                                         F.sum("file_rows").cast("bigint").alias("rows"))


def file_status(spark: SparkSession, table: str, active: str | DataFrame,
                superseded: str | DataFrame) -> DataFrame:
    """Files and rows of a table, split into the files it reads now
    (``active``) and those a compaction superseded."""
    per_file = _per_file(footer_scan(spark, {"active": active, "superseded": superseded}), "table")
    return (per_file.groupBy((F.col("table") == "active").alias("active"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("parts_count"),
                 F.sum("file_rows").cast("bigint").alias("rows_count"))
            .select(F.lit(table).alias("table"), "active", "parts_count", "rows_count")
            .orderBy(F.col("active").desc()))


def _overlaps(column: str, ranges: Sequence[tuple[str, str]]) -> F.Column:
    """A row group may hold a value in one of ``ranges`` of ``column`` (ISO
    text, which orders dates and these strings correctly); unknown
    statistics must be read."""
    lo, hi = F.col(f"{column}__min"), F.col(f"{column}__max")
    hit = F.lit(False)
    for a, b in ranges:
        hit = hit | ((lo <= F.lit(b)) & (hi >= F.lit(a)))
    return lo.isNull() | hi.isNull() | hit


def scan_cost(spark: SparkSession, tables: dict[str, str | DataFrame],
              bounds: dict[str, Sequence[tuple[str, str]]], read_columns: Sequence[str]
              ) -> DataFrame:
    """Per table: rows and stored bytes a filter must read when row groups are
    skipped by their min/max statistics.  ``bounds`` maps a filtered column
    to the value ranges it may take (as ISO text); ``read_columns`` are the
    columns the query reads.  An upper bound: page indexes can skip more."""
    f = footer_scan(spark, tables).where(F.col("column").isNotNull())
    stats = [F.max(F.when(F.col("column") == c, F.col(agg)))
             .alias(f"{c}__{agg.split('_')[0]}") for c in bounds for agg in ("min_value", "max_value")]
    groups = (f.groupBy("table", "file", "row_group")
              .agg(F.max("rg_rows").alias("rg_rows"),
                   F.sum(F.when(F.col("column").isin(*read_columns), F.col("compressed")))
                   .alias("rg_bytes"), *stats))
    needed = F.lit(True)
    for column, ranges in bounds.items():
        needed = needed & _overlaps(column, ranges)
    return (groups.groupBy("table")
            .agg(F.sum(F.when(needed, F.col("rg_rows")).otherwise(0)).cast("bigint").alias("read_rows"),
                 F.sum(F.when(needed, F.col("rg_bytes")).otherwise(0)).cast("bigint").alias("read_bytes"),
                 F.sum("rg_rows").cast("bigint").alias("total_rows"),
                 F.count(F.lit(1)).cast("bigint").alias("row_groups"),
                 F.count_if(needed).cast("bigint").alias("row_groups_read")))


def cohort_a_bounds(born_from: dt.date, born_to: dt.date, regions: Sequence[str]
                    ) -> dict[str, list[tuple[str, str]]]:
    return {"date_birth": [(born_from.isoformat(), born_to.isoformat())],
            "region": [(r, r) for r in regions]}


def cohort_b_bounds(region: str) -> dict[str, list[tuple[str, str]]]:
    return {"region": [(region, region)], "is_marital": [("1", "1")]}
