"""Compaction of an ingest target: many small files become a few large sorted
ones, readers are switched to them, and the superseded files stay in place
for the status report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlens.operators.layout import compact
from martlens.sources.catalog import create_view, ensure_database, fresh_table
from martlens.streaming.ingest import Target, commits, live_files, read_target

TARGET_BYTES = 128 * 1024 * 1024


def compact_target(spark: SparkSession, target: Target, database: str, table_name: str, dst: str,
                   keys: tuple[str, ...] = ("int_col",), target_bytes: int = TARGET_BYTES
                   ) -> tuple[DataFrame, str]:
    """Compact the committed rows of an ingest target into ``dst`` (files of
    about ``target_bytes``, sorted by ``keys``), verify the row count, and
    only then point ``table_name`` at the new files, for every session: the name
    is a permanent view of ``database``, replaced in one step.  Returns the
    compacted table and its location."""
    # There is a record file per commit, so they are read once for all steps.
    done = commits(spark, target).persist()
    compact(spark, read_target(spark, target, done=done), live_files(spark, target, done), dst, keys, target_bytes)
    done.unpersist()
    ensure_database(spark, database)
    create_view(spark, database, table_name, f"SELECT * FROM parquet.`{dst}`")
    return fresh_table(spark, f"`{database}`.`{table_name}`"), dst
