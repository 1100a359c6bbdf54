"""Comma-delimited text files read against a declared schema.

Two modes:

- ``read_csv``: real CSV.  Quoted fields keep commas and line breaks, inner
  quotes are doubled, one header line per file is skipped, and columns are
  matched by position.  A field that does not parse as its type becomes null
  and its row stays.  Empty fields read as null.  A file with quoted line
  breaks cannot be split between tasks, so each file is read by one task.
- ``read_raw``: the plain delimited-text reading of a warehouse text table.
  A record ends at every LF, CR or CR LF, fields split at every comma, quote
  characters stay in values, ``\\N`` is null, missing trailing fields are null
  and extra ones are dropped.  Lines split across tasks, so large files
  spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_NULL = "\\N"


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(path))


def raw_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The records of raw delimited files as text in ``value``, without the first line of
    each file, whatever it says, and without records that have no character.

    Lines are numbered by input split and place. The smallest number in a file's first split is
    its first line; those numbers, one per file, are broadcast and left out."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"),
        (F.col("_metadata.file_block_start") == 0).alias("_opens"), F.monotonically_increasing_id().alias("_line"))
    first = lines.where("_opens").groupBy("_file").agg(F.min("_line").alias("_line"))
    return lines.join(F.broadcast(first.select("_line")), "_line", "left_anti").where("value != ''").select("value")


def _field(fields: Column, i: int, dtype: T.DataType) -> Column:
    raw = F.get(fields, i)
    value = F.when(raw != RAW_NULL, raw)
    if isinstance(dtype, T.StringType):
        return value
    return F.when(raw != "", value).try_cast(dtype)


def raw_fields(value: Column) -> Column:
    return F.split(value, ",", -1)


def parse_raw(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns from raw records in ``value``; see the module notes."""
    fields = raw_fields(F.col("value"))
    return lines.select(*[_field(fields, i, f.dataType).alias(f.name)
                          for i, f in enumerate(schema.fields)])


def read_raw(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    return parse_raw(raw_lines(spark, path), schema)


def well_formed(schema: T.StructType) -> Column:
    """True when a raw record has exactly as many fields as the schema and
    every field that is neither ``\\N`` nor empty parses as its type."""
    fields = raw_fields(F.col("value"))
    ok = F.size(fields) == len(schema.fields)
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, T.StringType):
            continue
        raw = F.get(fields, i)
        ok = ok & (raw.isin(RAW_NULL, "") | raw.try_cast(f.dataType).isNotNull())
    return ok
