"""Importance resampling towards a target: documents whose words are more common in a
target corpus than in their own are likelier to be drawn.

Features are runs of consecutive words, hashed by CRC-32 into buckets. A bucket's gain is the
logarithm of its share in the target over its share in the documents; a document weighs the
sum of its features' gains, and noise that follows from its id turns the highest scores into
a weighted draw without replacement.

Hashing uses a head and a tail. The most frequent runs of the documents are found by a
mergeable sketch and sent to every task with their CRC state. All others take their CRC where
they occur, continued from the state of the words before. Both give the same numbers, so the
head affects speed only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.llm.frames import add_columns, bound_arrow_batches
from martlens.session import checkpointed

#: Bytes of text split into words at once, unless one word is longer.
BLOCK = 1 << 22
#: Lower-cases A-Z, keeps a-z, 0-9 and all bytes of other scripts, and blanks the rest.
TO_WORDS = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32
                 for b in range(256))


def runs_of(text: bytes | None, longest: int) -> Iterator[tuple[int, list]]:
    """The number of words and the runs of 1 to ``longest`` words, block by block.
    A single word is ``bytes``, a longer run a tuple of words."""
    text, at, before = text or b"", 0, []
    while at < len(text):
        block = text[at:at + BLOCK].translate(TO_WORDS)
        at += len(block)
        while at < len(text) and not block.endswith(b" "):
            more = text[at:at + BLOCK].translate(TO_WORDS)
            cut = more.find(b" ") + 1 or len(more)
            block += more[:cut]
            at += cut
        words = block.split()
        runs = list(words)
        joined = before + words
        for size in range(2, longest + 1):
            shift = max(0, len(before) - size + 1)
            runs += zip(*(joined[shift + i:] for i in range(size)))
        yield len(words), runs
        before = joined[-(longest - 1):] if longest > 1 else []


class RunStates(dict):
    """CRC-32 of runs of words joined by a space. Frequent runs are stored; the state of any
    other continues that of the run without its last word."""

    def __missing__(self, run: bytes | tuple) -> int:
        if isinstance(run, bytes):
            return crc32(run)
        return crc32(b" " + run[-1], self[run[:-1] if len(run) > 2 else run[0]])


def _trim(counts: Counter, size: int) -> None:
    """Keep at most ``size`` entries, lowering all by the largest count that goes. What occurs
    in over 1/``size`` of all additions always stays."""
    if len(counts) > size:
        cut = int(np.partition(np.fromiter(counts.values(), np.int64, len(counts)), -size - 1)[-size - 1])
        kept = {run: n - cut for run, n in counts.items() if n > cut}
        counts.clear()
        counts.update(kept)


def frequent_runs(texts: DataFrame, text_col: str, longest: int, size: int) -> RunStates:
    """States of up to ``size`` of the most frequent runs of one or two words."""
    bound_arrow_batches(texts.sparkSession)

    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for _, runs in runs_of(text, min(longest, 2)):
                    counts.update(runs)
                    if len(counts) > 8 * size:
                        _trim(counts, size)
        _trim(counts, size)
        keys = [run if isinstance(run, bytes) else b" ".join(run) for run in counts]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(counts.values(), pa.int64())],
                                         names=["run", "n"])

    found = (texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "run binary, n bigint")
             .groupBy("run").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "run").limit(size).collect())
    words = (tuple(bytes(r.run).split(b" ")) for r in found)
    return RunStates({w if len(w) > 1 else w[0]: crc32(b" ".join(w)) for w in words})


def bucket_totals(texts: DataFrame, text_col: str, states: RunStates, longest: int,
                  buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    bound_arrow_batches(texts.sparkSession)

    def count(batches):
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for _, runs in runs_of(text, longest):
                    found = np.fromiter(map(states.__getitem__, runs), np.int64, len(runs))
                    totals += np.bincount(found % buckets, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for r in (texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        totals[r.bucket] = r.n
    return totals


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """``floor(1000 ln(target share / source share))`` per bucket, one added to every count."""
    wanted, held, n = int(target.sum()) + len(target), int(source.sum()) + len(source), len(target)
    return np.array([math.floor(1000 * math.log((int(target[b]) + 1) * held / ((int(source[b]) + 1) * wanted)))
                     for b in range(n)], np.int64)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text", longest: int = 1, buckets: int = 10_000, min_words: int = 20,
             percent: int = 10, seed: int = 2024, head: int = 8192) -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with ``min_words`` words, ``percent`` in a hundred are drawn: those with
    the highest scores, ties going to the smaller id. ``rank`` numbers them from 1 and is null
    for the others. A null text has no words and weighs 0. Rows that repeat an id are drawn
    each on its own. An empty target makes all gains follow from the documents alone.
    """
    docs = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    states = frequent_runs(docs, "_text", longest, head)
    gains = bucket_gains(bucket_totals(target, target_col, states, longest, buckets),
                         bucket_totals(docs, "_text", states, longest, buckets))

    def make():
        def compute(batch):
            n_words, n_features, weights = [], [], []
            for text in batch.column("_text").to_pylist():
                words = features = weight = 0
                for n, runs in runs_of(text, longest):
                    found = np.fromiter(map(states.__getitem__, runs), np.int64, len(runs))
                    words, features = words + n, features + len(runs)
                    weight += int(gains[found % buckets].sum())
                n_words.append(words)
                n_features.append(features)
                weights.append(weight)
            return {"_words": pa.array(n_words, pa.int64()), "n_features": pa.array(n_features, pa.int64()),
                    "weight": pa.array(weights, pa.int64())}

        return compute

    weighed = add_columns(docs, make, "_words bigint, n_features bigint, weight bigint").drop("_text")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))
    # Ranges of the sorted rows are numbered apart, each from the rows of the earlier ones.
    order = [F.desc("_fits"), F.desc("score"), F.asc(id_col)]
    ranged = checkpointed(
        weighed.select(id_col, "n_features", "weight", score.alias("score"),
                       (F.col("_words") >= min_words).alias("_fits"))
        .repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_rows"), F.count_if("_fits").alias("_fit")).collect()
    drawn, before, offsets = percent * sum(r._fit for r in sizes) // 100, 0, [(-1, 0)]
    for r in sorted(sizes):
        offsets.append((r._range, before))
        before += r._rows
    offsets = ranged.sparkSession.createDataFrame(offsets, "_range int, _before bigint")
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranged.join(F.broadcast(offsets), "_range").withColumn("_place", place)
            .select(id_col, "n_features", "weight", "score",
                    F.when(F.col("_place") <= drawn, F.col("_place")).alias("rank")))
