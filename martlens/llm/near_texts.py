"""Near-duplicate documents by MinHash.

One hash function deals a document's shingles to bins and each bin keeps its smallest
hash; an empty bin copies a filled one chosen by a fixed random walk (one-permutation
hashing with optimal densification). Bands of bins are the buckets in which similar
documents meet. A bucket pairs its members with two centres only: the member that meets
the most documents over all its buckets, which is the text that a group's copies were
made from, and the one with the smallest id. So a bucket gives at most two candidates for
each member, however large it is. Candidates are confirmed on their full shingle sets.

Members of one bucket may still link with each other where neither links with a centre.
The documents that this leaves open meet once more, on their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.frames import add_columns, connected_components, text_chunks
from martlens.llm.words import MIX, WordHasher
from martlens.session import checkpointed

BINS, BANDS = 128, 32
STEP = np.uint64(0xD1342543DE82EF95)


def shingle_sets(texts: list[str], hasher: WordHasher, size: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in order. A text with fewer than ``size`` words
    has its whole sequence as one shingle; one without words has none."""
    words, counts = hasher(texts)
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        joined = joined * STEP + words[k:k + len(joined)]
    joined = (joined ^ joined >> np.uint64(31)) * MIX
    ends = np.cumsum(counts)
    for end, count in zip(ends.tolist(), counts.tolist()):
        if count >= size:
            yield np.unique(joined[end - count:end - size + 1])
        else:
            short = np.full(min(count, 1), count, np.uint64)
            for word in words[end - count:end]:
                short = short * STEP + word
            yield (short ^ short >> np.uint64(31)) * MIX


class Sketcher:
    """Band keys of shingle sets."""

    def __init__(self):
        rng = np.random.default_rng(11)
        self.edges = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
        self.walk = rng.integers(0, BINS, (BINS, 1024))
        self.factors = rng.integers(1, 2 ** 63, (BANDS, BINS // BANDS), dtype=np.uint64) | np.uint64(1)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        first = np.searchsorted(shingles, self.edges)
        filled = np.append(first[1:], len(shingles)) > first
        value = shingles[np.minimum(first, len(shingles) - 1)]
        source = np.arange(BINS)
        for steps in (16, self.walk.shape[1]):
            if (empty := np.flatnonzero(~filled[source])).size:
                hit = filled[self.walk[empty, :steps]]
                source[empty] = self.walk[empty, hit.argmax(axis=1)]
        source[~filled[source]] = filled.argmax()
        keys = (value[source].reshape(BANDS, -1) * self.factors).sum(axis=1, dtype=np.uint64)
        return (keys ^ keys >> np.uint64(29)) * MIX


def sketch(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_shingles``, ``print_a`` and ``print_b`` (equal for equal sets) and
    ``bands``, null for a text without words."""

    def make():
        hasher, sketcher = WordHasher(), Sketcher()

        def compute(batch):
            sizes, a, b, bands = [], [], [], []
            for texts in text_chunks(batch.column(text_col), 1_000_000):
                for s in shingle_sets(texts, hasher):
                    sizes.append(len(s))
                    a.append(s.sum(dtype=np.uint64).astype(np.int64))
                    b.append(((s ^ s >> np.uint64(33)) * STEP).sum(dtype=np.uint64).astype(np.int64))
                    bands.append(sketcher(s).astype(np.int64) if len(s) else None)
            return {"n_shingles": pa.array(sizes, pa.int64()), "print_a": pa.array(a, pa.int64()),
                    "print_b": pa.array(b, pa.int64()), "bands": pa.array(bands, pa.list_(pa.int64()))}

        return compute

    return add_columns(docs, make, "n_shingles bigint, print_a bigint, print_b bigint, "
                                   "bands array<bigint>")


def with_shingles(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``shingles``, the text's distinct shingle hashes."""

    def make():
        hasher = WordHasher()
        return lambda batch: {"shingles": pa.array(
            [s.astype(np.int64) for texts in text_chunks(batch.column(text_col), 1_000_000)
             for s in shingle_sets(texts, hasher)], pa.list_(pa.int64()))}

    return add_columns(docs, make, "shingles array<bigint>")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose sets have at least this Jaccard similarity."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= round(100 * similarity) * union).select("a", "b"))


def rarest_shared(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of different ``component`` that share one of their rarest shingles and
    may reach this similarity; all pairs that do reach it are among them.

    With the shingles of every set in one order, the first one that two sets share stands
    so early in both that what follows it suffices for the overlap they need.
    """
    percent = round(100 * similarity)
    single = sets.select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = single.groupBy("shingle").agg(F.count("*").alias("uses"))
    ordered = (single.join(counts, "shingle").groupBy("doc_id", "component", "n")
               .agg(F.array_sort(F.collect_list(F.struct("uses", "shingle"))).alias("ordered")))
    early = checkpointed(ordered.select("doc_id", "component", "n", F.posexplode(F.slice(
        "ordered", F.lit(1), (F.col("n") - F.ceil(percent * F.col("n") / 100) + 1).cast("int"))))
        .where("col.uses > 1")
        .select("doc_id", "component", "n", (F.col("n") - F.col("pos")).alias("rest"), "col.shingle"))
    a, b = early.alias("x"), early.alias("y")
    return (a.join(b, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                   & (F.col("x.component") != F.col("y.component"))
                   & ((100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.n") + F.col("y.n"))))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())


def near_texts(docs: DataFrame, similarity: float = 0.75, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents link when the Jaccard similarity of their sets of five-word shingles is at
    least ``similarity``; ``component_id`` is the smallest id reachable over links and the
    document with that id is kept. A text that is null or has no words links with nothing.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = checkpointed(sketch(docs).drop("text"))
    same = ["n_shingles", "print_a", "print_b"]
    first = (rows.where("n_shingles > 0").groupBy(same)
             .agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands")))
    first = checkpointed(first)

    # A key names its band too, since every band has factors of its own.
    members = first.select("first", "n_shingles", F.explode("bands").alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = checkpointed(members.join(sizes, "key"))
    met = members.groupBy("first").agg(F.sum("size").alias("met"))
    members = members.join(met, "first")
    most = F.max(F.struct("met", (-F.col("first")).alias("id"), "n_shingles"))
    centres = members.groupBy("key").agg(F.explode(F.array(
        F.struct((-most["id"]).alias("first"), most["n_shingles"].alias("n_shingles")),
        F.min(F.struct("first", "n_shingles")))).alias("centre"))
    smaller, larger = (f("n_shingles", "centre.n_shingles") for f in (F.least, F.greatest))
    pairs = checkpointed(
        members.join(centres, "key").where("first != centre.first").where(smaller >= similarity * larger)
        .select(F.least("first", "centre.first").alias("a"), F.greatest("first", "centre.first").alias("b"))
        .distinct())
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = checkpointed(with_shingles(docs.join(wanted, "doc_id")).select("doc_id", "shingles"))
    links = checkpointed(confirmed(pairs, sets, similarity))
    components = connected_components(links).withColumnRenamed("node", "first")

    # A bucket of two holds at most one document besides its centres.
    others = (members.where("size > 2").join(centres.groupBy("key").agg(F.collect_set("centre.first").alias("done")), "key")
              .where(~F.array_contains("done", F.col("first")))
              .join(components, "first", "left")
              .select("key", "first", F.coalesce("component", "first").alias("component")))
    split = others.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    left = (others.join(split.where("low < high"), "key")
            .select(F.col("first").alias("doc_id"), "component").distinct())
    left = checkpointed(with_shingles(docs.join(left, "doc_id"))
                        .select("doc_id", "component", "shingles").distinct())
    more = confirmed(rarest_shared(left, similarity), left, similarity)
    components = connected_components(links.union(more)).withColumnRenamed("node", "first")
    known = (first.join(components, "first", "left")
             .select(*same, F.coalesce("component", "first").alias("component_id")))
    inside = rows.where("n_shingles > 0").join(known, same).select("doc_id", "n_shingles", "component_id")
    outside = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return inside.union(outside).withColumn("kept", F.col("doc_id") == F.col("component_id"))
