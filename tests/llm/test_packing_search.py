"""Packing: very long white space, and the search across islands."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np

from martlens.llm import packing


def test_long_white_space_gets_the_ids_of_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_500_000, "plain"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in packing.token_pieces(rows, capacity=10 ** 8).collect():
        ids = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, packing.END_ID]
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_islands_run_and_never_end_worse_than_best_fit(spark, monkeypatch):
    # Best fit opens 4 sequences for these; 3 hold them all: 60+40, 50+30+20 and 50+30+20.
    counts, capacity = {60: 1, 50: 2, 40: 1, 30: 2, 20: 2}, 100
    for seed in range(3):
        rng = random.Random(seed)
        for sizes in (counts, Counter(rng.randrange(20, 70) for _ in range(60))):
            start = packing.best_fit(Counter(), Counter(sizes), capacity)
            found = packing.pack_lengths(spark, dict(sizes), capacity, epochs=2, generations=10)
            assert sum(found.values()) <= sum(start.values())
            placed = Counter()
            for pattern, copies in found.items():
                assert sum(pattern) <= capacity
                for size in pattern:
                    placed[size] += copies
            assert placed == Counter(sizes)


def test_evolution_mends_a_poor_packing():
    counts = Counter({size: 3 for size in range(20, 70)})
    alone = Counter({(size,): 3 for size in counts})
    best = packing.evolve([Counter(alone) for _ in range(4)], counts, 100, 60, random.Random(1))
    used = max(packing.fitness(p, 100) for p in best)[0]
    fewest = sum(size * n for size, n in counts.items()) // 100
    assert -used < 1.1 * fewest < 150
