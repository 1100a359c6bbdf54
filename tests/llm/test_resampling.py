"""Resampling against a plain computation, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from martlens.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1)
                        for i in range(len(words) - n + 1)]


def plain(docs, target, longest, buckets=10_000):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    held = Counter(bucket(f) for _, t in docs for f in features(t, longest)[1])
    wanted = Counter(bucket(f) for t in target for f in features(t, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (held.total() + buckets)
                                                / ((held[b] + 1) * (wanted.total() + buckets))))
    rows, fit = [], []
    for i, text in docs:
        n_words, found = features(text, longest)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, len(found), weight, score))
        if n_words >= 20:
            fit.append((-score, i))
    ranks = {i: n for n, (_, i) in enumerate(sorted(fit)[:len(fit) // 10], 1)}
    return sorted(r + (ranks.get(r[0]),) for r in rows)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_resampling_equals_a_plain_computation(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "BLOCK", 50)
    rng = random.Random(4)
    words = ["the", "The", "of", "é", "ßen", "x1", "日本", "don't", "a-b", *(f"w{n}" for n in range(40))]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randrange(0, 60))) for i in range(150)] + [(150, None), (151, ""), (152, "!" * 400),
                                                                    (153, "z" * 400), (154, text(3000))]
    target = [text(30) for _ in range(5)] + [None, ""]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, weight string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(frame, wanted, longest=longest, head=12)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == plain(docs, target, longest)


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
    rows = spark.createDataFrame([(1, "a " * 25)] * 20, "doc_id long, text string")
    ranks = [r["rank"] for r in resampling.resample(rows, empty).collect()]
    assert sorted(r for r in ranks if r) == [1, 2] and len(ranks) == 20


def test_trimming_keeps_what_is_frequent():
    counts = Counter({"often": 500, **{str(n): 1 + n % 3 for n in range(300)}})
    resampling._trim(counts, 10)
    assert "often" in counts and len(counts) <= 10
