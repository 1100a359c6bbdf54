"""Read the stored tables of a data folder (``<folder>/<name>.parquet``).

Tables with a declared schema are read against it, so a file whose column
types drift fails at once instead of changing results.  Column pruning and
filter pushdown reach the Parquet scan, as the reads are plain and lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlens.schemas import DECLARED


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table, against its declared schema when it has one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}
