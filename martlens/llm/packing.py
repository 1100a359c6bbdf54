"""Best-fit packing of token sequences by a grouping genetic algorithm.

Pieces of equal length are interchangeable, so the search never handles documents:
a packing is a list of patterns (the piece lengths that share a sequence) with the
number of sequences that use each. Its size depends on the sequence length, not on
the corpus, so all documents are packed together.

Islands, one task each, evolve packings. A child takes whole well-filled sequences
from one parent, keeps the other parent's sequences as far as their pieces are still
left, and best-fits the displaced pieces. After each epoch every island receives the
best packing of its neighbour. The search ends when a packing reaches the smallest
number of sequences that could hold all tokens, or after the last epoch.
"""

from __future__ import annotations

import json
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.llm.frames import bound_arrow_batches
from martlens.session import checkpointed

#: Splits text before byte pairs are merged; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 2

Packing = Counter  # pattern (lengths in descending order) -> sequences that use it


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Bytes to id, and special token to id, for a byte-level BPE vocabulary in the
    ``tokenizers`` JSON format. There a printable Latin-1 byte stands for itself, and the
    others, in order, for the characters from 256 on."""
    with open(path, encoding="utf-8") as handle:
        spec = json.load(handle)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
            if token not in special}, special


def token_pieces(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of each document's ids: ``doc_id, piece, start, length, ids_crc32``.

    A document is its token ids and an end id; a null text counts as empty. Longer ones are
    cut from the end into pieces of ``capacity``, so only the first may be shorter. The
    vocabulary (by default that of ``TOKENIZER_DIR``) is read by the driver and travels
    with the tasks. Where a text spells a special token out, it gets that token's id, as the
    ``tokenizers`` library gives it.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ranks, special = read_vocabulary(path)
    with open(path, encoding="utf-8") as handle:
        definition = handle.read()
    bound_arrow_batches(docs.sparkSession)

    def run(batches):
        import tiktoken

        encoding = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks,
                                     special_tokens=special)

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # about a million white-space characters in a row are too many for it
                from tokenizers import Tokenizer

                return np.array(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids)

        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(text or ""), END_ID).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            if rows:
                doc, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, batch.schema.field(0).type), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(packing: Packing, left: Counter, capacity: int) -> Packing:
    """``packing`` with the pieces ``left`` (length to count) added, the longest first, each
    to the fullest sequence that has room."""
    rooms: dict[int, Counter] = {}
    for pattern, copies in packing.items():
        rooms.setdefault(capacity - sum(pattern), Counter())[pattern] += copies
    for size in sorted(left, reverse=True):
        count = left[size]
        while count:
            room = min((r for r, group in rooms.items() if r >= size and group), default=None)
            if room is None:
                rooms.setdefault(capacity, Counter())[()] = -(-count // (capacity // size))
                continue
            pattern, copies = next(iter(rooms[room].items()))
            each = min(room // size, count)
            used = min(copies, count // each)
            rooms[room][pattern] -= used
            if not rooms[room][pattern]:
                del rooms[room][pattern]
            filled = tuple(sorted((*pattern, *[size] * each), reverse=True))
            rooms.setdefault(room - size * each, Counter())[filled] += used
            count -= used * each
    return Counter({p: n for group in rooms.values() for p, n in group.items() if p and n})


def crossover(giver: Packing, taker: Packing, counts: Counter, capacity: int,
              rng: random.Random) -> Packing:
    """A packing with some of the fullest patterns of ``giver``, then those of ``taker`` as
    far as their pieces are left, and the displaced pieces placed by best fit."""
    left, child = Counter(counts), Counter()
    floor = capacity * rng.uniform(0.97, 1.0)
    gifts = [p for p in giver if sum(p) >= floor and rng.random() < 0.5]
    kept = sorted(taker, key=lambda p: (-sum(p), rng.random()))
    kept = kept[:len(kept) - int(len(kept) * rng.uniform(0, 0.2))]
    for source, patterns in ((giver, gifts), (taker, kept)):
        for pattern in patterns:
            need = Counter(pattern)
            copies = min(source[pattern], *(left[s] // n for s, n in need.items()))
            if copies:
                child[pattern] += copies
                for s, n in need.items():
                    left[s] -= copies * n
    return best_fit(child, +left, capacity)


def fitness(packing: Packing, capacity: int) -> tuple[int, float]:
    """Fewer sequences first, then more unequal fills, which leave room to combine."""
    return (-sum(packing.values()),
            sum(n * (sum(p) / capacity) ** 2 for p, n in packing.items()))


def evolve(population: list[Packing], counts: Counter, capacity: int, generations: int,
           rng: random.Random) -> list[Packing]:
    """One island: tournament parents, a child each generation in place of the worst."""
    for _ in range(generations):
        pair = [max(rng.sample(population, 2), key=lambda p: fitness(p, capacity))
                for _ in range(2)]
        population.append(crossover(*pair, counts, capacity, rng))
        population.remove(min(population, key=lambda p: fitness(p, capacity)))
    return population


def pack_lengths(spark: SparkSession, counts: dict[int, int], capacity: int, islands: int = 4,
                 epochs: int = 3, generations: int = 24, population: int = 6) -> Packing:
    """The best packing found for ``counts`` (piece length to number of pieces)."""
    fewest = -(-sum(s * n for s, n in counts.items()) // capacity)
    counts = Counter(counts)
    elites = [best_fit(Counter(), counts, capacity)]
    for epoch in range(epochs):
        best = max(elites, key=lambda p: fitness(p, capacity))
        if sum(best.values()) <= fewest:
            break
        guests = list(elites)

        def island(batches, epoch=epoch, guests=guests):
            for batch in batches:
                for k in batch.column(0).to_pylist():
                    rng = random.Random(1000 * epoch + k)
                    start = [guests[k % len(guests)], guests[(k + 1) % len(guests)]]
                    while len(start) < population:
                        start.append(crossover(start[0], Counter(), counts, capacity, rng))
                    top = max(evolve(start, counts, capacity, generations, rng),
                              key=lambda p: fitness(p, capacity))
                    text = json.dumps([[list(p), n] for p, n in top.items()])
                    yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([text])],
                                                     names=["island", "packing"])

        rows = (spark.range(0, islands, 1, islands).mapInArrow(island, "island long, packing string")
                .orderBy("island").collect())
        elites = [Counter({tuple(p): n for p, n in json.loads(r.packing)}) for r in rows] + [best]
    return max(elites, key=lambda p: fitness(p, capacity))


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of :func:`token_pieces` with their place: ``sequence_id`` and ``offset``.

    The n-th piece of a length takes the n-th place that the packing has for that length.
    Pieces are numbered within hashed buckets of each length, so one very common length
    is spread over many tasks.
    """
    spark = docs.sparkSession
    pieces = checkpointed(token_pieces(docs, vocabulary_path, capacity, id_col, text_col))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("bucket", F.pmod(F.hash("doc_id", "piece"), F.lit(buckets)))
    sizes = checkpointed(pieces.groupBy("length", "bucket").count())
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    packing = pack_lengths(spark, counts, capacity)

    places, taken, first = [], Counter(), 0
    for pattern, copies in sorted(packing.items()):
        offset = 0
        for size in pattern:
            places.append((size, taken[size], first, offset))
            taken[size] += copies
            offset += size
        first += copies
    # 40 bits number the pieces of one length.
    sizes_, starts, sequences, offsets = (np.array(c, np.int64) for c in
                                          (zip(*sorted(places)) if places else [[]] * 4))
    keys = (sizes_ << 40) | starts

    def place(batches):
        for batch in batches:
            length, number = (batch.column(n).to_numpy() for n in ("length", "number"))
            at = np.searchsorted(keys, (length << 40) | number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(sequences[at] + number - starts[at]),
                 pa.array(offsets[at])], names=[*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    offsets_df = sizes.select("length", "bucket",
                              F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    numbered = (pieces.withColumn("within", F.row_number().over(within) - 1)
                .join(offsets_df, ["length", "bucket"])
                .select(*names, (F.col("earlier") + F.col("within")).alias("number")))
    kind = docs.schema[id_col].dataType.simpleString()
    return numbered.mapInArrow(place, f"doc_id {kind}, piece int, start bigint, length bigint, "
                                      "ids_crc32 bigint, sequence_id bigint, offset bigint")
