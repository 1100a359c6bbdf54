"""Reproducible generation of the sample table and the person register.

Rows come from ``spark.range``; every value is a column expression of a
hashed draw of (seed, row id), so generation has no shuffle, scales linearly
with the number of partitions, and gives the same rows for the same seed and
``n`` however the range is split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.dates import timestamp_ntz, years_crossed
from martlens.functions.draws import normal, uniform_u32, uuid_v4
from martlens.operators.layout import write_sorted
from martlens.schemas import PERSONS, SAMPLES
from martlens.session import new_work_dir
from martlens.sources.tables import read_table

AS_OF = dt.datetime(2025, 12, 31)
SAMPLE_ROWS_N = 10_000_000
PERSONS_N = 100_000_000
# Bucket upper bounds of r / 500000 for A to E; anything above is F.
BUCKET_BOUNDS = [("A", 1500), ("B", 3000), ("C", 4500), ("D", 6000), ("E", 7300)]
ROWS_PER_FILE = 2_000_000


def _ids(spark: SparkSession, n: int, start: int = 0) -> DataFrame:
    parts = max(spark.sparkContext.defaultParallelism, -(-n // 1_000_000))
    return spark.range(start, start + n, 1, parts)


def generate_samples(spark: SparkSession, n: int = SAMPLE_ROWS_N, seed: int = 0,
                     as_of: dt.datetime = AS_OF, start: int = 0, shared_draw: bool = True
                     ) -> DataFrame:
    """``n`` sample rows from one 32-bit draw ``r`` per row: ``int_col`` =
    r mod 999 + 1; ``dt_col`` = as_of minus floor(r / 1000) seconds;
    ``str_col`` = the first bucket whose bound r / 500000 does not exceed;
    ``uuid_col`` a random version-4 UUID.

    Row ids run from ``start``, so consecutive batches of one seed are
    generated with ``start`` = 0, n, 2n, ... and never repeat a row.  With
    ``shared_draw=False`` each of the three derived columns takes its own
    draw, so they are no longer correlated."""
    ident = F.col("id")
    draws = {c: uniform_u32(seed, 0 if shared_draw else salt, ident)
             for c, salt in (("int", 0), ("dt", 1), ("str", 2))}
    r_int, r_dt, r_str = (F.col(f"r_{c}") for c in ("int", "dt", "str"))
    bucket = F.lit("F")
    for name, bound in reversed(BUCKET_BOUNDS):
        bucket = F.when(r_str <= F.lit(bound * 500_000), F.lit(name)).otherwise(bucket)
    return (_ids(spark, n, start)
            .select(ident, *[d.alias(f"r_{c}") for c, d in draws.items()])
            .select((r_int % 999 + 1).cast("bigint").alias("int_col"),
                    uuid_v4(seed, 10, ident).alias("uuid_col"),
                    F.timestamp_add("SECOND", -F.floor(r_dt / 1000), timestamp_ntz(as_of))
                    .alias("dt_col"),
                    bucket.alias("str_col")))


def generate_persons(spark: SparkSession, n: int = PERSONS_N, seed: int = 0,
                     as_of: dt.datetime = AS_OF) -> DataFrame:
    """``n`` person rows: ``id`` uniform on 32-bit integers (repeats stay);
    ``region`` = id mod 70 + 20 as text; ``date_birth`` = 1970-01-01 plus
    k days, k = floor(Normal(10000, 1700)) raised to 0; ``gender`` 1 when
    id mod 3 = 1; ``is_marital`` 1 when (id mod 70 + 20 + k) mod 3 = 0 and the
    age at ``as_of`` is over 18; ``dt_create`` = ``as_of`` at midnight."""
    row = F.col("row")
    ident, k = F.col("id"), F.col("k")
    born = F.date_add(F.lit(dt.date(1970, 1, 1)), k.cast("int"))
    n_region = ident % 70 + 20
    married = ((n_region + k) % 3 == 0) & (years_crossed(F.lit(as_of.date()), born) > 18)
    return (_ids(spark, n).withColumnRenamed("id", "row")
            .select(uniform_u32(seed, 0, row).alias("id"),
                    F.greatest(F.floor(normal(seed, 1, row, 10000.0, 1700.0)), F.lit(0)).alias("k"))
            .select(ident.cast("bigint").alias("id"),
                    n_region.cast("string").alias("region"),
                    born.alias("date_birth"),
                    F.when(ident % 3 == 1, 1).otherwise(0).cast("smallint").alias("gender"),
                    F.when(married, 1).otherwise(0).cast("smallint").alias("is_marital"),
                    timestamp_ntz(dt.datetime.combine(as_of.date(), dt.time()))
                    .alias("dt_create")))


def _conform(df: DataFrame, template: DataFrame) -> DataFrame:
    """Select ``df`` in the column order and types of ``template``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in template.schema.fields])


def generate_samples_job(spark: SparkSession, data_dir: str, n: int = SAMPLE_ROWS_N,
                         seed: int = 0) -> DataFrame:
    """Generate the sample table in the schema of the stored sample rows, write
    it sorted by ``int_col`` and return it read back."""
    template = read_table(spark, data_dir, "sample_rows").select(*SAMPLES.fieldNames())
    path = new_work_dir(spark, "generated_samples")
    write_sorted(_conform(generate_samples(spark, n, seed), template), path, ["int_col"],
                 max(1, -(-n // ROWS_PER_FILE)))
    return spark.read.parquet(path)


def generate_persons_job(spark: SparkSession, data_dir: str, n: int = PERSONS_N,
                         seed: int = 0) -> DataFrame:
    """Generate the person register in the stored persons schema, write it
    sorted by ``date_birth`` and return it read back."""
    template = read_table(spark, data_dir, "persons").select(*PERSONS.fieldNames())
    path = new_work_dir(spark, "generated_persons")
    write_sorted(_conform(generate_persons(spark, n, seed), template), path, ["date_birth"],
                 max(1, -(-n // ROWS_PER_FILE)))
    return spark.read.parquet(path)
