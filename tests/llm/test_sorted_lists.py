"""Top-k by reading sorted lists: same result as scoring everything, with less work."""

from __future__ import annotations

import numpy as np

from martlens.llm.top_k import SortedLists, best_of_block


def clustered(seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, 8)) * 20
    return np.floor(centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 8)) * 2)


def test_clustered_vectors_are_neither_all_read_nor_all_scored():
    vectors = clustered()
    lists = SortedLists(vectors)
    lists.best(vectors[:10], 20)
    assert lists.entries_read < 0.7 * vectors.size
    assert lists.scores_resolved < 0.1 * 10 * len(vectors)


def test_best_equal_scoring_everything():
    for vectors in (clustered(), np.random.default_rng(1).integers(-9, 9, (500, 32)).astype(float),
                    np.ones((50, 3)), clustered()[:5]):
        ids, asked = np.arange(len(vectors)) * 3, np.arange(0, len(vectors), 7)
        query, near, score = best_of_block(ids, vectors, ids[asked], vectors[asked], 20)
        for q in asked:
            full = sorted((-int(vectors[q] @ v), i * 3) for i, v in enumerate(vectors) if i != q)[:20]
            mine = query == q * 3
            assert list(zip((-score[mine]).tolist(), near[mine].tolist())) == full
