"""Cohort counts on the person register and bucket summaries of sample rows.

Query A (``cohort_by_birth_range``) and query B (``cohort_married``) are the
two queries used to compare stored layouts: both filter on the columns a
layout can cluster on, so the Parquet scan skips row groups whose min/max
statistics miss the filter (``PushedFilters`` in the plan).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.dates import years_crossed
from martlens.sources.tables import read_table

AS_OF = dt.date(2025, 12, 31)
# Query A defaults: born in January 2000, four regions.
BORN_FROM = dt.date(2000, 1, 1)
BORN_TO = dt.date(2000, 1, 31)
REGIONS_A = ("20", "25", "43", "59")
# Query B default region.
REGION_B = "80"


def _cohort_counts(as_of: dt.date) -> list[Column]:
    age = years_crossed(F.lit(as_of), F.col("date_birth"))
    return [
        F.count_if((F.col("gender") == 1) & age.between(20, 40)).cast("bigint").alias("cnt_male"),
        F.count_if((F.col("gender") == 0) & age.between(18, 30)).cast("bigint").alias("cnt_female"),
    ]


def cohort_by_birth_range(persons: DataFrame, born_from: dt.date = BORN_FROM,
                          born_to: dt.date = BORN_TO, regions: Sequence[str] = REGIONS_A,
                          as_of: dt.date = AS_OF) -> DataFrame:
    """Query A: per region in ``regions``, men aged 20-40 and women aged 18-30
    among people born between ``born_from`` and ``born_to`` (inclusive).
    Age counts year boundaries up to ``as_of``.  Every stored row counts."""
    return (persons.where(F.col("date_birth").between(F.lit(born_from), F.lit(born_to))
                          & F.col("region").isin(*regions))
            .groupBy("region").agg(*_cohort_counts(as_of)))


def cohort_married(persons: DataFrame, region: str = REGION_B, as_of: dt.date = AS_OF
                   ) -> DataFrame:
    """Query B: the same two counts for married people of one region, without
    the region column; no row at all when nobody matches."""
    return (persons.where((F.col("is_marital") == 1) & (F.col("region") == region))
            .groupBy("region").agg(*_cohort_counts(as_of)).drop("region"))


def bucket_summary(samples: DataFrame) -> DataFrame:
    """Per ``str_col`` bucket: distinct non-null identifiers and the integer total."""
    return samples.groupBy("str_col").agg(
        F.countDistinct("uuid_col").cast("bigint").alias("unique_uuids"),
        F.sum("int_col").cast("bigint").alias("total_int"))


def approx_bucket_summary(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``bucket_summary`` with a HyperLogLog++ estimate of the distinct count,
    for tables too large to count distinct values exactly."""
    return samples.groupBy("str_col").agg(
        F.approx_count_distinct("uuid_col", rsd).cast("double").alias("approx_unique_uuids"),
        F.sum("int_col").cast("bigint").alias("total_int"))


def cohort_by_birth_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_by_birth_range(read_table(spark, data_dir, "persons"))


def cohort_married_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_married(read_table(spark, data_dir, "persons"))


def bucket_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket_summary(read_table(spark, data_dir, "sample_rows"))


def approx_bucket_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_bucket_summary(read_table(spark, data_dir, "sample_rows"))


def generated_table_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the generated person table and the landed sample rows."""
    from martlens.operators.checks import row_counts

    return row_counts({name: read_table(spark, data_dir, name)
                       for name in ("persons", "sample_rows")})
