"""Removal of repeated passages through longest-previous-factor arrays.

A byte goes when it lies in a passage of at least ``length`` bytes that also starts
earlier in the corpus. In the order of all suffixes, those that share their first
``length`` bytes are neighbours, and the smallest position among them is the copy to
keep: every other one has a previous factor of that length.

The corpus is too large for one suffix array, so suffixes are dealt to tasks first. The
key of a suffix is the smallest hash of the short grams in its first ``length`` bytes;
equal beginnings have equal keys. Neighbouring suffixes mostly share their key and travel
as one run. Runs whose key occurs once are dropped before any text moves, and of equal
beginnings that a task holds together only the first moves, so that a passage which
many texts share does not gather in one place.

A task orders its suffixes by their bytes, to a depth of ``length``: first by a few, then
twice as many at a time, and only where suffixes still tie. Equal beginnings stand side by
side in the order of the corpus. So a suffix has a previous factor of that length exactly if
the previous smaller position beside it begins alike; a next smaller one cannot exist.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.frames import add_columns, bound_arrow_batches
from martlens.llm.words import MIX

GRAM = 32
#: Suffixes handled at once, and the longest run of suffixes with one key.
BLOCK, LONGEST_RUN = 1 << 18, 60_000
#: Bytes of runs whose suffixes a task orders together. Up to 2 ** 21, two ranks and a position
#: fit into one number, which sorts fastest.
TOGETHER = 2_000_000
#: The same where runs arrive dealt by key. Few bytes at a time stay in the processor's cache.
ONCE_DEALT = 1 << 18
#: Bytes of text for each bucket that suffixes are dealt to, and the parts of a bucket.
BUCKET, PARTS = 1 << 24, 256
FACTORS = [np.uint64(f) for f in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                                  0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                                  0x589965CC75374CC3)]


def fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at every position that has so many."""
    h = (data.astype(np.uint64) + np.uint64(1)) * MIX
    h ^= h >> np.uint64(29)
    size, level = 1, 0
    while size < length:  # two shorter hashes, overlapping in the last step, make a longer one
        step = min(size, length - size)
        longer = h[:-step] * FACTORS[level]
        longer += h[step:]
        longer ^= longer >> np.uint64(32)
        h, size, level = longer, size + step, level + 1
    return h * MIX


def suffix_runs(data: np.ndarray, valid: np.ndarray, length: int):
    """Key, first position and length of each run of ``valid`` positions with one key, and
    whether the key's gram stands twice nearby, as in a text that repeats itself."""
    found, table = [], np.zeros(1 << 20, bool)
    for at in range(0, len(data) - length + 1, BLOCK):
        grams = fingerprints(data[at:at + BLOCK + length - 1], GRAM)
        least, size = grams, 1
        while size < length - GRAM + 1:
            step = min(size, length - GRAM + 1 - size)
            least, size = np.minimum(least[:-step], least[step:]), size + step
        ok = valid[at:at + len(least)]
        new = np.ones(len(ok), bool)
        new[1:] = (least[1:] != least[:-1]) | ~ok[:-1]
        new[::LONGEST_RUN] = True
        first = np.flatnonzero(new & ok)
        if len(first):
            key = least[first]
            table[key >> np.uint64(44)] = True
            near, count = np.unique(grams[table[grams >> np.uint64(44)]], return_counts=True)
            table[key >> np.uint64(44)] = False
            found.append((key, first + at, np.add.reduceat(ok, first, dtype=np.int64),
                          count[np.searchsorted(near, key)] > 1))
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.uint64)] * 4


def _rows(buckets: np.ndarray, columns: dict[str, np.ndarray], kinds: dict[str, str],
          data: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per bucket with the packed values of its entries."""
    order = np.argsort(buckets, kind="stable")
    present, edges = np.unique(buckets[order], return_index=True)
    parts = list(zip(present.tolist(), np.split(order, edges[1:])))
    out = {"bucket": pa.array([b for b, _ in parts], pa.int32())}
    for name, values in columns.items():
        out[name] = pa.array([values[p].astype(kinds[name]).tobytes() for _, p in parts], pa.binary())
    if data is not None:
        out["data"] = pa.array([b"".join([data[i] for i in p]) for _, p in parts], pa.binary())
    return pa.RecordBatch.from_pydict(out)


def _unpack(table: pa.Table, kinds: dict[str, str]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(n).to_pylist()), k) for n, k in kinds.items()]


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of every position's next ``length`` bytes among all, in byte order. Equal bytes
    have equal ranks. Positions with fewer bytes left have no meaningful rank."""
    n = len(data)
    size = min((64 - n.bit_length()) // 8, length)
    bits = np.uint64(n.bit_length())
    mask = (np.uint64(1) << bits) - np.uint64(1)
    padded = np.concatenate([data, np.zeros(size, np.uint8)])
    key = np.zeros(n, np.uint64)
    for i in range(size):
        key <<= np.uint64(8)
        key |= padded[i:i + n]
    key <<= bits
    key |= np.arange(n, dtype=np.uint64)
    key.sort()
    at = (key & mask).astype(np.int64)
    key >>= bits
    rank, base = np.zeros(n + length, np.uint32), np.zeros(n, np.uint32)
    while True:
        # ``at`` holds positions in order. Those with one ``base`` tied before this step, and
        # those with one ``key`` still do. A rank is the place of the first that ties.
        place = np.arange(len(at), dtype=np.uint32)
        new, outer = np.ones(len(at) + 1, bool), np.ones(len(at), bool)
        np.not_equal(key[1:], key[:-1], out=new[1:-1])
        np.not_equal(base[1:], base[:-1], out=outer[1:])
        base = (base + np.maximum.accumulate(place * new[:-1])
                - np.maximum.accumulate(place * outer))
        rank[at] = base
        tied = ~(new[1:] & new[:-1])
        at, base = at[tied], base[tied]
        if size >= length or not len(at):
            return rank[:n]
        step = min(size, length - size)
        key = base.astype(np.uint64) << bits
        key |= rank[at + step]
        if n.bit_length() <= 21:
            key <<= bits
            key |= at.view(np.uint64)
            key.sort()
            at = (key & mask).astype(np.int64)
            key >>= bits
        else:
            order = np.argsort(key)
            at, key = at[order], key[order]
        base, size = (key >> bits).astype(np.uint32), size + step


def may_repeat(data: np.ndarray, length: int) -> np.ndarray:
    """False where the next ``length`` bytes surely stand nowhere else in ``data``, by their hash."""
    prints = [fingerprints(data[i:i + BLOCK + length - 1], length)
              for i in range(0, len(data) - length + 1, BLOCK)]
    found = np.zeros(len(data), bool)
    if prints:
        key, bits = np.concatenate(prints), np.uint64(len(data).bit_length())
        key >>= bits
        key <<= bits
        key |= np.arange(len(key), dtype=np.uint64)
        key.sort()
        at = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        key >>= bits
        same = key[1:] == key[:-1]
        found[at[1:][same]] = found[at[:-1][same]] = True
    return found


def compare_runs(doc: np.ndarray, start: np.ndarray, n: np.ndarray, data: np.ndarray, length: int):
    """For runs of ``n`` suffixes whose bytes follow each other in ``data``: each suffix's run,
    its place in the run, and whether the same beginning stands earlier. Runs come in the
    order of the corpus. Only runs that may hold a repeat have their suffixes ordered."""
    n = n.astype(np.int64)
    size = n + length - 1
    begin = np.cumsum(size) - size
    before = np.concatenate([[0], np.cumsum(may_repeat(data, length))])
    chosen = before[begin + n] > before[begin]
    offset = np.cumsum(size * chosen) - size * chosen
    order = np.lexsort((start, doc))
    n, offset = n[order], offset[order]
    run = np.repeat(np.arange(len(n)), n)
    within = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    run, later = order[run], np.zeros(len(run), bool)
    if chosen.any():
        some = np.repeat(chosen[order], n)
        ranks = suffix_ranks(data[np.repeat(chosen, size)], length)[(np.repeat(offset, n) + within)[some]]
        later[some] = has_previous_factor(ranks, doc[run[some]], (start[run] + within)[some])
    return run, within, later


def stretches(marked: np.ndarray, run: np.ndarray, within: np.ndarray):
    """Run, first place and length of each stretch of marked suffixes within one run."""
    first, last = marked.copy(), marked.copy()
    first[1:] &= ~marked[:-1] | (within[1:] == 0)
    last[:-1] &= ~marked[1:] | (within[1:] == 0)
    return run[first], within[first], within[last] - within[first] + 1


def first_copies(runs: dict[str, np.ndarray], data: bytes, length: int):
    """``runs`` (columns of RUN) without the suffixes whose beginning stands earlier among them,
    the bytes of each, and the runs of those suffixes, whose ``start`` is -1 - start."""
    run, within, later = compare_runs(runs["doc"], runs["start"], runs["n"],
                                      np.frombuffer(data, np.uint8), length)
    size = runs["n"] + length - 1
    offset = np.cumsum(size) - size
    found = []
    for marked in (~later, later):
        which, at, n = stretches(marked, run, within)
        found.append({**{k: v[which] for k, v in runs.items()}, "start": runs["start"][which] + at, "n": n})
        if marked is not later:
            begin = offset[which] + at
            pieces = [data[a:b] for a, b in zip(begin.tolist(), (begin + n + length - 1).tolist())]
    found[1]["start"] = -1 - found[1]["start"]
    return found[0], pieces, found[1]


#: ``text`` is the CRC-32 of the text, which tells rows with one id apart.
RUN = {"key": "<u8", "doc": "<i8", "text": "<u4", "start": "<i4", "n": "<u2"}
#: A run whose bytes travel with it. Runs with one key share their part of a bucket.
SENT = {"part": "<u1", "doc": "<i8", "text": "<u4", "start": "<i4", "n": "<u2"}


def parts_together(part: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """Runs of ``size`` bytes in groups of whole parts, of up to ONCE_DEALT bytes if they can be."""
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.diff(part[order], prepend=-1))
    groups, begin, total = [], 0, 0
    for at, more in zip(edges.tolist(), np.add.reduceat(size[order], edges).tolist()):
        if total and total + more > ONCE_DEALT:
            groups.append(order[begin:at])
            begin, total = at, 0
        total += more
    return [*groups, order[begin:]]


def repeated_passages(docs: DataFrame, length: int = 100, buckets: int | None = None) -> DataFrame:
    """``doc, text, start, stop``: passages of ``docs`` (``doc_id``: long, ``text``) that also
    start earlier, with the CRC-32 of their text. They may overlap, and their union holds
    every byte to remove. Rows with one id share their positions, so that none of two equal
    rows is the earlier one."""
    spark = docs.sparkSession
    bound_arrow_batches(spark)
    if not buckets:
        size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
        buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET)

    def deal(batches):
        for batch in batches:
            raw = [(t or "").encode("utf-8", "replace") for t in batch.column(1).to_pylist()]
            gap = bytes(length)
            data = np.frombuffer(gap.join(raw) + gap, np.uint8)
            sizes = np.array([len(r) for r in raw], np.int64)
            starts = np.cumsum(sizes + length) - sizes - length
            turns = np.zeros(len(data) + 1, np.int8)
            long = sizes >= length
            turns[starts[long]] += 1
            turns[(starts + sizes)[long] - length + 1] -= 1
            key, first, n, twice = suffix_runs(
                data, np.cumsum(turns[:-1], dtype=np.int8).astype(bool), length)
            if not len(key):
                continue
            which = np.searchsorted(starts, first, side="right") - 1
            doc, start = batch.column(0).to_numpy()[which], first - starts[which]
            crc = np.array([zlib.crc32(r) for r in raw], np.int64)[which]
            # Keys that repeat within this batch need no partner elsewhere: their runs are spread
            # by document, and one marker (n = 0) stands for them where their key is compared.
            _, at, back, count = np.unique(key, return_index=True, return_inverse=True,
                                           return_counts=True)
            known = np.bincount(back, twice + (count[back] > 1)) > 0
            marks, known = at[known], known[back]
            place = np.where(known, doc.view(np.uint64) * MIX >> np.uint64(20), key) % np.uint64(buckets)
            place = np.concatenate([place, key[marks] % np.uint64(buckets)]).astype(np.int64)
            columns = {"key": np.concatenate([key, key[marks]]), "doc": np.concatenate([doc, doc[marks]]),
                       "text": np.concatenate([crc, crc[marks]]),
                       "start": np.concatenate([np.where(known, -1 - start, start), start[marks]]),
                       "n": np.concatenate([n, np.zeros(len(marks), np.int64)])}
            yield _rows(place, columns, RUN)

    def pair(table: pa.Table) -> pa.Table:
        key, doc, text, start, n = _unpack(table, RUN)
        known = start < 0
        order = np.argsort(key)
        order = order[~known[order]]
        same = key[order][1:] == key[order][:-1]
        keep = known.copy()
        keep[order[1:][same]] = keep[order[:-1][same]] = True
        keep &= n > 0
        return pa.table({"doc": doc[keep], "text": text[keep].astype(np.int64),
                         "key": key[keep].astype(np.int64),
                         "start": np.where(known, -1 - start, start)[keep].astype(np.int32),
                         "n": n[keep].astype(np.int32)})

    runs = (docs.select("doc_id", "text").mapInArrow(
        deal, "bucket int, key binary, doc binary, text binary, start binary, n binary")
        .groupBy("bucket").applyInArrow(pair, "doc bigint, text bigint, key bigint, start int, n int"))
    runs = runs.groupBy("doc").agg(F.collect_list(F.struct("text", "key", "start", "n")).alias("runs"))

    def fetch(batches):
        found, data, size = [], [], 0

        def send():
            columns = {k: np.array(v, np.int64) for k, v in zip(("key", "doc", "text", "start", "n"), zip(*found))}
            kept, pieces, later = first_copies(columns, b"".join(data), length)
            # Later copies are settled, so they are spread by document and take no text along.
            place = np.concatenate([kept["key"].view(np.uint64),
                                    later["doc"].view(np.uint64) * MIX >> np.uint64(20)])
            columns = {k: np.concatenate([kept[k], later[k]]) for k in ("doc", "text", "start", "n")}
            columns["part"] = place // np.uint64(buckets) % np.uint64(PARTS)
            return _rows((place % np.uint64(buckets)).astype(np.int64), columns, SENT,
                         pieces + [b""] * len(later["n"]))

        for batch in batches:
            for name, text, runs in zip(*(batch.column(c).to_pylist() for c in range(3))):
                if not runs:
                    continue
                raw = (text or "").encode("utf-8", "replace")
                crc = zlib.crc32(raw)
                for r in runs:
                    if r["text"] != crc:
                        continue
                    found.append((r["key"], name, crc, r["start"], r["n"]))
                    data.append(raw[r["start"]:r["start"] + r["n"] + length - 1])
                    size += len(data[-1])
                    if size >= TOGETHER:
                        yield send()
                        found, data, size = [], [], 0
        if found:
            yield send()

    def compare(table: pa.Table) -> pa.Table:
        part, doc, text, start, n = _unpack(table, SENT)
        n = n.astype(np.int64)
        settled = start < 0
        parts = [(doc[settled], text[settled], -1 - start[settled], n[settled])]
        if not settled.all():
            data = b"".join(table.column("data").to_pylist())
            part, doc, text, start, n = (c[~settled] for c in (part, doc, text, start, n))
            size = n + length - 1
            begin = np.cumsum(size) - size
            for some in parts_together(part.astype(np.int64), size):
                piece = np.frombuffer(b"".join([data[a:a + b] for a, b in zip(begin[some].tolist(),
                                                                             size[some].tolist())]), np.uint8)
                run, within, later = compare_runs(doc[some], start[some], n[some], piece, length)
                which, at, count = stretches(later, run, within)
                which = some[which]
                parts.append((doc[which], text[which], start[which] + at, count))
        doc, text, start, n = (np.concatenate(c) for c in zip(*parts))
        return pa.table({"doc": doc, "text": text.astype(np.int64), "start": start.astype(np.int64),
                         "stop": start + n + length - 1})

    # A left join, like the one that applies the result, so that Spark shuffles the texts once.
    return (docs.select("doc_id", "text").join(runs, F.col("doc_id") == F.col("doc"), "left")
            .select("doc_id", "text", "runs")
            .mapInArrow(fetch, "bucket int, doc binary, text binary, start binary, n binary, part binary, data binary")
            .groupBy("bucket").applyInArrow(compare, "doc bigint, text bigint, start bigint, stop bigint"))


def has_previous_factor(ranks: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For suffixes in the order of the corpus, given by the ranks of their beginnings and their
    places: whether one with the same beginning stands at an earlier place."""
    n = np.uint64(max(len(ranks), 1))
    order = np.sort(ranks.astype(np.uint64) * n + np.arange(len(ranks), dtype=np.uint64))
    order = (order % n).astype(np.int64)
    ranked = ranks[order]
    # Rows that share an id share places, so a suffix is compared with the first of its equals.
    groups = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    first = np.repeat(order[groups], np.diff(groups, append=len(order)))
    later = np.empty(len(ranks), bool)
    later[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return later


def _with_passages(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    cuts = (repeated_passages(plain, length).groupBy("doc")
            .agg(F.collect_list(F.struct("text", "start", "stop")).alias("_cuts"))
            .withColumnRenamed("doc", "_cut_doc"))
    return docs.join(cuts, F.col(id_col) == F.col("_cut_doc"), "left").drop("_cut_doc")


def _kept(text: str | None, cuts: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text's bytes, its size, and the number of removed runs."""
    raw = (text or "").encode("utf-8", "replace")
    parts, at, spans = [], 0, 0
    crc = zlib.crc32(raw) if cuts else 0
    for cut in sorted((c for c in cuts or [] if c["text"] == crc), key=lambda c: c["start"]):
        if cut["start"] > at or not spans:
            parts.append(raw[at:cut["start"]])
            spans += 1
        at = max(at, cut["stop"])
    return b"".join([*parts, raw[at:]]), len(raw), spans


def repeat_report(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` for the UTF-8
    bytes of each text. A null text counts as empty."""

    def make():
        def compute(batch):
            kept = [_kept(*pair) for pair in zip(batch.column(text_col).to_pylist(),
                                                 batch.column("_cuts").to_pylist())]
            return {"n_bytes": pa.array([n for _, n, _ in kept], pa.int64()),
                    "n_removed": pa.array([n - len(k) for k, n, _ in kept], pa.int64()),
                    "n_spans": pa.array([s for *_, s in kept], pa.int64()),
                    "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k, *_ in kept])}

        return compute

    return add_columns(_with_passages(docs, id_col, text_col, length), make,
                       "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string").drop("_cuts")


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` without the repeated passages of their texts. A character that is cut in the
    middle goes as a whole. A null text stays null."""

    def make():
        return lambda batch: {text_col: pa.array(
            [t if not cuts else _kept(t, cuts)[0].decode("utf-8", "ignore") for t, cuts in
             zip(batch.column(text_col).to_pylist(), batch.column("_cuts").to_pylist())], pa.string())}

    return add_columns(_with_passages(docs, id_col, text_col, length), make, f"`{text_col}` string").drop("_cuts")
