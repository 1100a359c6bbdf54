"""Buffered ingest with limits: landed files are gathered until they have waited long enough or
the next one would take them past a number of rows or bytes, and are then written together.

Files wait in the landing folder, not in memory. The stream looks for new files once per
``seconds``, so none waits longer, and deals what it finds into writes in landing order. Each
write is one commit of the ingest target, numbered from 1, so everything that reads a target
reads this one too. A batch id lands once: a later delivery of it adds nothing. The committed
batch ids decide what is left to write, so a restart in the middle of several writes goes on
with the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martlens.schemas import SAMPLE_ROWS
from martlens.streaming.ingest import (SOURCE_FILE, SOURCE_TIME, Target, accepted_arrivals, commits,
                                       landing_stream)


@dataclass(frozen=True)
class FlushLimits:
    """When gathered files are written: after ``seconds``, or before they pass ``rows`` or
    ``bytes`` (their size as landed). A file that alone passes one is written alone."""

    seconds: int = 100
    rows: int = 1_000_000
    bytes: int = 100_000_000


def deal(files: Iterable[Row], limits: FlushLimits) -> Iterator[list[Row]]:
    """The files (with ``rows`` and ``bytes``), in order, in groups within the limits."""
    group, rows, size = [], 0, 0
    for f in files:
        if group and (rows + f.rows > limits.rows or size + f.bytes > limits.bytes):
            yield group
            group, rows, size = [], 0, 0
        group.append(f)
        rows, size = rows + f.rows, size + f.bytes
    if group:
        yield group


def _write(spark: SparkSession, files: list[Row], number: int, target: Target, schema: T.StructType) -> None:
    """One write: the rows of ``files``, then the record that commits them."""
    folder = f"epoch={number}/attempt={uuid.uuid4().hex}"
    arrivals = spark.createDataFrame([(f.batch_id, f[SOURCE_FILE], f.rows) for f in files],
                                     f"batch_id bigint, {SOURCE_FILE} string, rows bigint").coalesce(1)
    rows = (spark.read.schema(schema).parquet(*sorted({unquote(f[SOURCE_FILE]) for f in files}))
            .withColumn(SOURCE_FILE, F.col("_metadata.file_path")))
    (rows.join(F.broadcast(arrivals), ["batch_id", SOURCE_FILE], "left_semi").select(*schema.names)
     .write.parquet(f"{target.data}/{folder}"))
    arrivals.write.parquet(f"{target.commits}/{folder}")


def flush(spark: SparkSession, batch: DataFrame, target: Target, limits: FlushLimits,
          schema: T.StructType = SAMPLE_ROWS) -> None:
    """Write the files behind ``batch`` whose batch ids are not committed yet. Only one row per
    file reaches Spark's driver, which lists the same files for the stream."""
    done = commits(spark, target)
    number = done.agg(F.max("epoch")).first()[0] or 0
    sizes = batch.groupBy("batch_id", SOURCE_FILE, SOURCE_TIME).agg(
        F.count("*").alias("rows"), F.first("source_bytes").alias("bytes"))
    files = (sizes.join(accepted_arrivals(sizes, done), ["batch_id", SOURCE_FILE], "left_semi")
             .orderBy(SOURCE_TIME, SOURCE_FILE, "batch_id").collect())
    for number, group in enumerate(deal(files, limits), number + 1):
        _write(spark, group, number, target, schema)


def start_buffered(spark: SparkSession, landing: str, target: Target, checkpoint: str,
                   limits: FlushLimits = FlushLimits(), schema: T.StructType = SAMPLE_ROWS,
                   available_now: bool = False) -> StreamingQuery:
    """Start the ingest. ``available_now`` writes what has landed and stops."""
    stream = (landing_stream(spark, landing, schema, None)
              .withColumn("source_bytes", F.col("_metadata.file_size")))

    def handle(batch: DataFrame, _: int) -> None:
        flush(batch.sparkSession, batch, target, limits, schema)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{limits.seconds} seconds").start()


def write_log(spark: SparkSession, target: Target) -> DataFrame:
    """Per landed batch: its rows in the target and the number of the write that committed them."""
    return (commits(spark, target).where("rows > 0")
            .select("batch_id", "rows", F.col("epoch").alias("write_no")))
