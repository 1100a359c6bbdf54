"""Merges a later export of a table into the stored table by key.

A stored table is a folder: every merge writes a whole new version, the rows that it replaced
go to a history, and a commit record then makes both visible together. Readers take committed
versions only, so a merge that stops halfway changes nothing, and a reader that started before
a merge keeps its files. One merge runs at a time. Old versions stay until their owner removes
them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INSERTED, UPDATED, UNCHANGED = "inserted", "updated", "unchanged"
COMMIT_SCHEMA = "version bigint, attempt string, inserted bigint, updated bigint"


def merges(spark: SparkSession, root: str) -> DataFrame:
    """One row per merge that changed the table: its number, folder and counts."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/commits")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def _rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_merged(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of the table as of its last merge."""
    last = merges(spark, root).orderBy(F.desc("version")).first()
    return _rows(spark, f"{root}/versions/{last.attempt}", schema) if last else spark.createDataFrame([], schema)


def read_history(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every replaced row as it was, with ``version``: the merge that replaced it."""
    done = merges(spark, root).where("updated > 0").select("version", "attempt")
    if done.isEmpty():
        return spark.createDataFrame([], T.StructType([*schema, T.StructField("version", T.LongType())]))
    rows = _rows(spark, f"{root}/history", T.StructType([*schema, T.StructField("attempt", T.StringType())]))
    return rows.join(F.broadcast(done), "attempt").select(*schema.names, "version")


def merge_export(spark: SparkSession, root: str, export: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``export`` into the table at ``root`` (made by the first merge) and return the table
    with ``change``: ``inserted``, ``updated`` or ``unchanged``.

    A row with an unknown key is added. One that differs in any column, null being equal to null,
    replaces the stored row whole. Stored rows whose key the export lacks stay. Exact repeats in
    the export count once; of different rows with one key the greatest, column by column, counts.
    A merge that changes no row leaves table and history as they are.
    """
    schema = export.schema
    row = F.struct(*schema.names)
    new = export.groupBy(*keys).agg(F.max(row).alias("new")).select(
        *(F.col(k).alias(f"_new_{k}") for k in keys), "new")
    old = read_merged(spark, root, schema).select(*(F.col(k).alias(f"_old_{k}") for k in keys), row.alias("old"))
    same_key = [F.col(f"_new_{k}").eqNullSafe(F.col(f"_old_{k}")) for k in keys]
    change = (F.when(F.col("old").isNull(), INSERTED)
              .when(F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old")), UPDATED)
              .otherwise(UNCHANGED))
    attempt = uuid.uuid4().hex
    version = f"{root}/versions/{attempt}"
    (new.join(old, same_key, "full")
     .select(F.coalesce("new", "old").alias("row"), change.alias("change"), "old")
     .select("row.*", "change", F.when(F.col("change") == UPDATED, F.col("old")).alias("replaced"))
     .write.parquet(version))

    written = spark.read.parquet(version)
    counts = written.agg(F.count_if(F.col("change") == INSERTED).alias("inserted"),
                         F.count_if(F.col("change") == UPDATED).alias("updated")).first()
    if counts.updated:
        (written.where(F.col("replaced").isNotNull()).select("replaced.*")
         .write.parquet(f"{root}/history/attempt={attempt}"))
    if counts.inserted or counts.updated:
        number = 1 + (merges(spark, root).agg(F.max("version")).first()[0] or 0)
        (spark.createDataFrame([(number, attempt, counts.inserted, counts.updated)], COMMIT_SCHEMA)
         .coalesce(1).write.parquet(f"{root}/commits/{attempt}"))
    return written.drop("replaced")
