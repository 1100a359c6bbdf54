"""Distributed scan of Parquet footers: one row per file, row group and column.

Storage reports (sizes, file counts, scan cost) need metadata, not data.  The
live files of each table are listed (for a streaming sink, its metadata log
decides which files are live), spread over tasks, and each task opens only
the footers of its files with pyarrow.  No data page is read.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOOTER_SCHEMA = (
    "table string, file string, file_rows bigint, footer_bytes bigint, row_groups int, "
    "row_group int, rg_rows bigint, column string, compressed bigint, uncompressed bigint, "
    "min_value string, max_value string, encodings string")


_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
ARROW_SCHEMA = pa.schema([(f.split(" ")[0], _ARROW_TYPES[f.split(" ")[1]])
                          for f in FOOTER_SCHEMA.split(", ")])


def _open(path: str):
    import pyarrow.fs as pafs

    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_file(inner)


def _stat(value) -> str | None:
    if value is None:
        return None
    return value.isoformat() if hasattr(value, "isoformat") else str(value)


def _footer_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pyarrow.parquet as pq

    names = ARROW_SCHEMA.names
    for batch in batches:
        out = {n: [] for n in names}
        for table, path in zip(batch.column("table").to_pylist(), batch.column("file").to_pylist()):
            with _open(path) as handle:
                meta = pq.ParquetFile(handle).metadata
            chunks = []
            for rg in range(meta.num_row_groups):
                group = meta.row_group(rg)
                for c in range(group.num_columns):
                    col = group.column(c)
                    stats = col.statistics if col.is_stats_set else None
                    has = stats is not None and stats.has_min_max
                    chunks.append((rg, group.num_rows, col.path_in_schema,
                                   col.total_compressed_size, col.total_uncompressed_size,
                                   _stat(stats.min) if has else None,
                                   _stat(stats.max) if has else None,
                                   ",".join(col.encodings)))
            for chunk in chunks or [(None,) * 8]:
                values = (table, path, meta.num_rows, meta.serialized_size, meta.num_row_groups,
                          *chunk)
                for n, v in zip(names, values):
                    out[n].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=ARROW_SCHEMA)


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length`` of every Parquet data file under ``folder``, listed by
    the file source (hidden and ``_``-prefixed entries are skipped, contents
    are not read)."""
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(folder)
            .select("path", "length"))


def footer_scan(spark: SparkSession, tables: dict[str, str | DataFrame]) -> DataFrame:
    """Footer rows for each named table, given by its folder or by a DataFrame
    with a ``path`` column of its live files.  Files without row groups yield
    one row with null chunk fields, so they still count as files."""
    listings = []
    for name, where in tables.items():
        files = folder_files(spark, where) if isinstance(where, str) else where
        listings.append(files.select(F.lit(name).alias("table"), F.col("path").alias("file")))
    listing = listings[0]
    for more in listings[1:]:
        listing = listing.unionByName(more)
    slots = spark.sparkContext.defaultParallelism * 4
    # Ship the reader with the task, so executors need pyarrow but not this
    # package on their Python path.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return listing.repartition(slots, "file").mapInArrow(_footer_rows, FOOTER_SCHEMA)
