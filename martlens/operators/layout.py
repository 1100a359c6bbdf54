"""Stored layouts of a table: clustered writes, copies under a new key or codec,
and compaction of many small files.

A clustered write range-partitions on the key (Spark samples the key to pick
boundaries, so a hot key value cannot leave one task with most rows unless
it is a single value) and sorts inside each partition; each partition becomes
one file.  Files then cover disjoint key ranges and their row groups carry
tight min/max statistics, which the Parquet reader uses to skip data for
range filters on the key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_sorted(df: DataFrame, path: str, keys: Sequence[str], n_files: int,
                 options: dict[str, str] | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` to ``path`` as at most ``n_files`` Parquet files, split by
    ranges of ``keys`` and sorted by them inside each file.  ``options`` go to
    the Parquet writer (codec, encodings, row-group size).

    A hash of the whole row follows the keys in the range boundaries, so a
    single key value held by a large share of the rows is spread over
    several files instead of one; neighbouring files then share at most
    that one boundary value."""
    tie = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tie")
    writer = (df.repartitionByRange(n_files, *[F.col(k) for k in keys], tie)
              .sortWithinPartitions(*keys)
              .write.mode(mode))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.parquet(path)
    return path


def codec_options(codec: str = "zstd", level: int | None = 3,
                  delta_columns: Sequence[str] = (), row_group_bytes: int | None = None
                  ) -> dict[str, str]:
    """Writer options for a chosen codec and delta-encoded columns.

    Parquet has one codec per file.  With the v2 writer, an integer, date or
    timestamp column whose dictionary is turned off is written with
    DELTA_BINARY_PACKED encoding, which suits sorted dates."""
    opts = {"compression": codec}
    if level is not None and codec == "zstd":
        opts["parquet.compression.codec.zstd.level"] = str(level)
    if delta_columns:
        opts["parquet.writer.version"] = "v2"
        for column in delta_columns:
            opts[f"parquet.enable.dictionary#{column}"] = "false"
    if row_group_bytes is not None:
        opts["parquet.block.size"] = str(row_group_bytes)
    return opts


def recluster(spark: SparkSession, src: str, dst: str, keys: Sequence[str], n_files: int,
              options: dict[str, str] | None = None) -> DataFrame:
    """Copy the Parquet table at ``src`` to a new table at ``dst`` clustered on
    ``keys``; the source stays as it is.  Returns the copy, read back."""
    write_sorted(spark.read.parquet(src), dst, keys, n_files, options)
    return spark.read.parquet(dst)


def files_for_bytes(files: DataFrame, target_bytes: int) -> int:
    """How many files of at most about ``target_bytes`` the listed files'
    contents need (``files`` has a ``length`` column); only the one-row
    total reaches the driver."""
    total = files.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")).collect()[0]["bytes"]
    return max(1, math.ceil(total / target_bytes))


def compact(spark: SparkSession, source: DataFrame, files: DataFrame, dst: str,
            keys: Sequence[str], target_bytes: int = 128 * 1024 * 1024,
            options: dict[str, str] | None = None) -> DataFrame:
    """Rewrite the rows of ``source`` (a table read whose data files are listed
    in ``files``) as a few files of about ``target_bytes`` sorted by ``keys``
    at the new location ``dst``, and check that no row was lost or added.
    The old files are left in place for the caller to retire.  Returns the
    compacted table, read back."""
    write_sorted(source, dst, keys, files_for_bytes(files, target_bytes), options)
    compacted = spark.read.parquet(dst)
    before, after = source.count(), compacted.count()
    if before != after:
        raise RuntimeError(f"compaction wrote {after} rows to {dst}, expected {before}")
    return compacted
