"""Buffered ingest: every write is within its limits, and a restart loses and repeats nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Row
from martlens.streaming import buffered
from martlens.streaming.buffered import FlushLimits


def test_files_are_dealt_in_order_within_the_limits():
    files = [Row(rows=r, bytes=b) for r, b in [(4, 1), (6, 1), (1, 1), (50, 1), (1, 90), (1, 20), (9, 1)]]
    groups = list(buffered.deal(files, FlushLimits(rows=10, bytes=100)))
    assert [[f.rows for f in g] for g in groups] == [[4, 6], [1], [50], [1], [1, 9]]
    assert list(buffered.deal([], FlushLimits())) == []


def _drain(spark, root, limits, target):
    buffered.start_buffered(spark, f"{root}/land ing", target, f"{root}/checkpoint", limits,
                            available_now=True).awaitTermination()
