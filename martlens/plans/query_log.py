"""Reports over a query-log table: latest finished queries and timing means.

Top-k is planned as ``TakeOrderedAndProject``: each partition keeps its own
best ``k`` rows and only those are merged, so no sort of the whole log and no
single large task.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.sources.tables import read_table

FINISHED = "QueryFinish"
RESULT_COLUMNS = ["query", "query_duration_ms", "memory_usage", "read_rows", "read_bytes"]
# The three stored layouts of the person table, as named in logged query text.
PERSON_TABLES = ("person_data", "person_data_opt", "person_data_codec")


def recent_queries(log: DataFrame, pattern: str | None = None, k: int = 5) -> DataFrame:
    """The ``k`` finished queries with the latest ``event_time``, optionally only
    those whose text matches the SQL LIKE ``pattern`` (case-sensitive)."""
    kept = log.where(F.col("type") == FINISHED)
    if pattern is not None:
        kept = kept.where(F.col("query").like(pattern))
    return kept.orderBy(F.col("event_time").desc()).limit(k).select(*RESULT_COLUMNS)


def query_timing_summary(log: DataFrame, names: Sequence[str] = PERSON_TABLES, k: int = 5
                         ) -> DataFrame:
    """Per table name: finished queries whose text contains it, and the mean
    duration and rows read of the latest ``k`` of them (null when none)."""
    wanted = log.sparkSession.createDataFrame([(n,) for n in names], "table_name string")
    named = F.explode(F.filter(F.array(*map(F.lit, names)), lambda n: F.col("query").contains(n)))
    latest = Window.partitionBy("table_name").orderBy(F.desc("event_time"), "query_duration_ms", "read_rows")
    recent = F.col("place") <= k
    found = (log.where(F.col("type") == FINISHED)
             .select(named.alias("table_name"), "event_time", "query_duration_ms", "read_rows")
             .withColumn("place", F.row_number().over(latest)).groupBy("table_name")
             .agg(F.count(F.lit(1)).alias("matched"),
                  F.avg(F.when(recent, F.col("query_duration_ms"))).alias("mean_duration_ms"),
                  F.avg(F.when(recent, F.col("read_rows"))).alias("mean_read_rows")))
    return wanted.join(found, "table_name", "left").select(
        "table_name", F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        F.col("mean_duration_ms").cast("double"), F.col("mean_read_rows").cast("double"))


def query_shape(query: Column) -> Column:
    """Query text without its literals: quoted text, numbers and lists of them become ``?``, A-Z is
    lower-cased, and white space is made single and dropped beside commas and parentheses.

    A doubled quote inside quoted text splits it into neighbours, which are joined again. Unclosed
    text runs to the end. The patterns never nest a repetition, so long lists need no deep stack.
    """
    steps = [(r"'[^']*(?:'|\z)", "'"), ("'+", "?"), ("[A-Z]+", None),
             (r"(?<![a-z0-9_])[0-9]+(?:\.[0-9]+)?(?![a-z0-9_])", "?"),
             (r"[ \t\r\n]+", " "), (r" ?([,()]) ?", "$1"), (r"(?<=\?),\?", ""), (r"(?<=\(\?\)),\(\?\)", "")]
    for pattern, replacement in steps:
        query = (F.translate(query, ascii_uppercase, ascii_lowercase) if replacement is None
                 else F.regexp_replace(query, pattern, replacement))
    return F.btrim(query, F.lit(" ;"))


def query_shape_costs(log: DataFrame) -> DataFrame:
    """Ended queries by shape: how many finished and failed, their total time and rows read, and the
    most memory that one of them took."""
    finished = F.col("type") == FINISHED
    return (log.where(F.col("type") != "QueryStart")
            .select(query_shape(F.col("query")).alias("shape"), finished.alias("finished"), "query_duration_ms",
                    "read_rows", "memory_usage")
            .groupBy("shape")
            .agg(F.count_if("finished").alias("finished"), F.count_if(~F.col("finished")).alias("failed"),
                 F.sum("query_duration_ms").alias("total_duration_ms"), F.sum("read_rows").alias("total_read_rows"),
                 F.max("memory_usage").alias("max_memory_usage")))


def query_shape_costs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_shape_costs(read_table(spark, data_dir, "query_log"))


def recent_queries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_queries(read_table(spark, data_dir, "query_log"))


def recent_queries_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_queries(read_table(spark, data_dir, "query_log"), "%person_data%")


def query_timing_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_timing_summary(read_table(spark, data_dir, "query_log"))
