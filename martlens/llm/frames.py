"""Helpers shared by the corpus operators: columns computed per Arrow batch,
and connected components of a link table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlens.session import checkpointed

#: Text handled at once inside a task, in characters, unless one text is longer.
CHUNK_CHARS = 4_000_000


def bound_arrow_batches(spark: SparkSession, n_bytes: str = "16m") -> None:
    """Bound the Arrow batches sent to Python by size, so that a few thousand very
    long texts never arrive as one batch. A bound that the session sets is kept."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, "2147483647") in ("2147483647", "-1", "2147483647b"):
        spark.conf.set(key, n_bytes)


def text_chunks(column: pa.Array, limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts of a column in order, nulls as empty text, in lists of bounded size."""
    chunk, size = [], 0
    for text in column.to_pylist():
        text = text or ""
        if chunk and size + len(text) > limit:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def add_columns(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]],
                ddl: str) -> DataFrame:
    """``df`` with the columns of ``ddl`` computed per Arrow batch.

    ``make`` runs once per task and returns the function from a batch to the new
    columns. A column of ``df`` with the same name is replaced in its place.
    """
    bound_arrow_batches(df.sparkSession)
    new = StructType.fromDDL(ddl)
    fields = [next((n for n in new if n.name == f.name), f) for f in df.schema]
    fields += [n for n in new if n.name not in df.columns]
    names, made = [f.name for f in fields], set(new.names)

    def run(batches):
        compute = make()
        for batch in batches:
            if batch.num_rows:
                out = compute(batch)
                yield pa.RecordBatch.from_arrays(
                    [out[n] if n in made else batch.column(n) for n in names], names=names)

    return df.mapInArrow(run, StructType(fields))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``: long), where
    component is the smallest node reachable over links in either direction.

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest node it knows. Paths shrink to stars in a logarithmic number of
    rounds. Each round is aggregated with partial aggregation and written to the
    checkpoint folder; only the count of changed rows reaches the driver.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a > b").distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = checkpointed(
            large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low).distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
                           .distinct()))
