"""Layouts of the person table and the reports that compare them.

Three copies are compared, each holding every person row:

- ``date_birth``: clustered on birth date, default codec;
- ``region_date_birth``: clustered on region, then birth date;
- ``date_birth_codec``: clustered on birth date, zstd level 3, with
  delta-encoded ``date_birth`` and ``dt_create``.

Query A filters a birth-date range, so it reads little of the birth-date
layouts; query B filters one region, so it reads little only of the
region-first layout.  ``scan_cost`` measures this from footers;
``layout_benchmark`` also times the queries.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators.layout import codec_options, write_sorted
from martlens.plans import cohorts, storage
from martlens.session import new_work_dir
from martlens.sources.tables import read_table, table_path

N_FILES = 16
# Row groups of 16 MiB: fine enough that a range filter on the clustering key
# skips most of a file, large enough for efficient scans.
ROW_GROUP_BYTES = 16 * 1024 * 1024
LAYOUTS = {
    "date_birth": (["date_birth"], {}),
    "region_date_birth": (["region", "date_birth"], {}),
    "date_birth_codec": (["date_birth"], codec_options("zstd", 3, ["date_birth", "dt_create"])),
}
PERSON_COLUMNS = ["id", "region", "date_birth", "gender", "is_marital", "dt_create"]
QUERY_A_COLUMNS = ["region", "date_birth", "gender"]
QUERY_B_COLUMNS = ["region", "is_marital", "date_birth", "gender"]


def write_layouts(persons: DataFrame, root: str, n_files: int = N_FILES,
                  row_group_bytes: int | None = ROW_GROUP_BYTES, layouts: dict | None = None
                  ) -> dict[str, str]:
    """Write each layout of ``persons`` as its own table under ``root``;
    returns layout name -> table path."""
    paths = {}
    for name, (keys, options) in (layouts or LAYOUTS).items():
        opts = dict(options)
        if row_group_bytes is not None:
            opts["parquet.block.size"] = str(row_group_bytes)
        paths[name] = write_sorted(persons, f"{root}/{name}", keys, n_files, opts)
    return paths


def run_cohorts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Queries A and B, with their defaults, on every layout; one row per layout
    and result row.  Every layout must give the same rows."""
    frames = []
    for layout, path in paths.items():
        persons = spark.read.parquet(path)
        a = cohorts.cohort_by_birth_range(persons)
        b = cohorts.cohort_married(persons).withColumn("region", F.lit(None).cast("string"))
        for query, df in (("A", a), ("B", b)):
            frames.append(df.select(F.lit(layout).alias("layout"), F.lit(query).alias("query"),
                                    "region", "cnt_male", "cnt_female"))
    return reduce(DataFrame.unionByName, frames)


def layout_scan_cost(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows and bytes queries A and B must read from each layout when row
    groups are skipped by their statistics."""
    a = storage.scan_cost(spark, paths, storage.cohort_a_bounds(
        cohorts.BORN_FROM, cohorts.BORN_TO, cohorts.REGIONS_A), QUERY_A_COLUMNS)
    b = storage.scan_cost(spark, paths, storage.cohort_b_bounds(cohorts.REGION_B), QUERY_B_COLUMNS)
    return (a.withColumn("query", F.lit("A")).unionByName(b.withColumn("query", F.lit("B")))
            .select(F.col("table").alias("layout"), "query", "read_rows", "read_bytes",
                    "total_rows", "row_groups", "row_groups_read"))


def benchmark(spark: SparkSession, paths: dict[str, str], repeats: int = 3) -> DataFrame:
    """Times queries A and B on each layout (best of ``repeats`` runs, each a
    freshly planned query fetching its few result rows, so no run reuses
    another's shuffle output) next to the rows and bytes each must read."""
    timings = []
    queries = {"A": cohorts.cohort_by_birth_range, "B": cohorts.cohort_married}
    for layout, path in paths.items():
        for query, build in queries.items():
            best, rows = None, 0
            for _ in range(repeats):
                start = time.perf_counter()
                rows = len(build(spark.read.parquet(path)).collect())
                spent = time.perf_counter() - start
                best = spent if best is None else min(best, spent)
            timings.append((layout, query, float(best), rows))
    times = spark.createDataFrame(timings, "layout string, query string, seconds double, "
                                           "result_rows int")
    return times.join(layout_scan_cost(spark, paths), ["layout", "query"])


def size_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return storage.table_size(spark, paths)


# -- jobs over a data folder -------------------------------------------------

def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons")


def persons_sorted_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons written clustered on ``date_birth`` into at most 16 files."""
    path = new_work_dir(spark, "person_data")
    write_sorted(_persons(spark, data_dir), path, ["date_birth"], N_FILES,
                 {"parquet.block.size": str(ROW_GROUP_BYTES)})
    return spark.read.parquet(path)


def persons_recluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons copied into a new table clustered on (region, date_birth)."""
    path = new_work_dir(spark, "person_data_opt")
    write_sorted(_persons(spark, data_dir), path, ["region", "date_birth"], N_FILES,
                 {"parquet.block.size": str(ROW_GROUP_BYTES)})
    return spark.read.parquet(path)


def persons_recompress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons copied clustered on ``date_birth`` with zstd level 3 and delta
    dates; the stored sizes of this copy and of a default-codec copy are
    written beside it as a small report table."""
    root = new_work_dir(spark, "person_recompress")
    paths = write_layouts(_persons(spark, data_dir), root, layouts={
        k: LAYOUTS[k] for k in ("date_birth", "date_birth_codec")})
    size_report(spark, paths).write.parquet(f"{root}/size_report")
    return spark.read.parquet(paths["date_birth_codec"])


def cohorts_on_layouts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = write_layouts(_persons(spark, data_dir), new_work_dir(spark, "person_layouts"))
    return run_cohorts(spark, paths)


def scan_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and bytes A and B must read per layout; small row groups (256 KiB)
    make the difference visible at small scale."""
    paths = write_layouts(_persons(spark, data_dir), new_work_dir(spark, "person_layouts"),
                          row_group_bytes=256 * 1024)
    return layout_scan_cost(spark, paths)


def layout_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = write_layouts(_persons(spark, data_dir), new_work_dir(spark, "person_layouts"),
                          row_group_bytes=256 * 1024)
    return benchmark(spark, paths)


def table_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the sample table and of the person table's three layouts."""
    paths = write_layouts(_persons(spark, data_dir), new_work_dir(spark, "person_layouts"))
    return size_report(spark, {"sample_rows": table_path(data_dir, "sample_rows"),
                               **{f"persons_{k}": v for k, v in paths.items()}})


def column_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.column_size(spark, table_path(data_dir, "sample_rows"))


def file_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.file_counts(spark, {name: table_path(data_dir, name)
                                       for name in ("persons", "sample_rows")})
