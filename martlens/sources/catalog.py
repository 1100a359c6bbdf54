"""Catalog helpers: databases, typed tables at chosen locations, appends and
views.

Tables are external Parquet tables whose location the caller names (a folder
shared by the cluster), so declaring a table never depends on a
machine-local warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` only if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def declare_table(spark: SparkSession, database: str, table: str, schema: T.StructType,
                  location: str) -> None:
    """Declare a typed Parquet table if it is missing; an existing table and
    its rows are left as they are."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({ddl_columns(schema)}) "
              f"USING parquet LOCATION '{location}'")


def declared_columns(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """One row per declared column: table_name, 1-based position, column_name
    and the Spark SQL type name, read from the catalog (metadata only)."""
    rows = []
    for table in tables:
        for pos, f in enumerate(spark.table(f"`{database}`.`{table}`").schema.fields, start=1):
            rows.append((table, pos, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def append_by_position(df: DataFrame, qualified_table: str) -> None:
    """Append rows to a table, matching columns by position after casting each
    to the table's type (``INSERT INTO t SELECT ...``)."""
    target = df.sparkSession.table(qualified_table).schema
    cols = [F.col(f"`{src}`").cast(t.dataType).alias(t.name)
            for src, t in zip(df.columns, target.fields)]
    df.select(*cols).write.insertInto(qualified_table)


def append_with_defaults(df: DataFrame, qualified_table: str, defaults: dict[str, Column]
                         ) -> None:
    """Append rows that supply only some columns, by name; each missing column
    takes its default, and the rows are written in the table's column order."""
    target = df.sparkSession.table(qualified_table).schema
    cols = []
    for f in target.fields:
        source = F.col(f"`{f.name}`") if f.name in df.columns else defaults[f.name]
        cols.append(source.cast(f.dataType).alias(f.name))
    df.select(*cols).write.insertInto(qualified_table)


def create_view(spark: SparkSession, database: str, name: str, sql: str) -> None:
    """Create or replace a permanent view of ``database`` from SQL text over its tables."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {sql}")
    finally:
        spark.catalog.setCurrentDatabase(before)


def fresh_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """A table or view with every file that is there now. A session remembers the file lists of the
    tables it has read, so one that read before another session's append misses the new files."""
    spark.catalog.refreshTable(qualified_name)
    return spark.table(qualified_name)
