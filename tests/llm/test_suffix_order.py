"""Suffix ordering behind the removal of repeated passages, on made-up bytes and texts."""

from __future__ import annotations

import numpy as np
import pytest

from martlens.llm import repeats
from tests.llm.test_corpus_operators import prose


@pytest.mark.parametrize("letters, n, length", [(2, 300, 5), (2, 3000, 100), (3, 500, 7),
                                                (256, 1000, 3), (1, 400, 100)])
def test_ranks_equal_sorted_beginnings(letters, n, length):
    data = np.random.default_rng(n).integers(0, letters, n).astype(np.uint8)
    data[n // 2:n // 2 + 120] = data[:120]
    text = data.tobytes()
    beginnings = [text[i:i + length] for i in range(n - length + 1)]
    places = {b: i for i, b in enumerate(sorted(set(beginnings)))}
    ranks = repeats.suffix_ranks(data, length)[:len(beginnings)]
    assert np.unique(ranks, return_inverse=True)[1].tolist() == [places[b] for b in beginnings]


def test_a_large_table_orders_like_small_ones():
    """Above 2 ** 21 bytes the sort keys no longer hold the positions."""
    block = np.frombuffer(prose(1, 5000).encode(), np.uint8)
    data = np.tile(block, 2 ** 21 // len(block) + 2)
    ranks = repeats.suffix_ranks(data, 100)
    one = repeats.suffix_ranks(np.tile(block, 2), 100)[:len(block)]
    for at in (0, len(block), 40 * len(block)):
        part = ranks[at:at + len(block)]
        assert (part == ranks[:len(block)]).all()
        assert (np.argsort(part, kind="stable") == np.argsort(one, kind="stable")).all()


def test_runs_of_one_key_stay_together(monkeypatch):
    monkeypatch.setattr(repeats, "ONCE_DEALT", 100)
    part, size = np.array([3, 1, 3, 2, 1, 9]), np.array([60, 30, 70, 40, 20, 10])
    groups = [sorted(g.tolist()) for g in repeats.parts_together(part, size)]
    assert groups == [[1, 3, 4], [0, 2], [5]]


def test_buckets_of_many_parts_change_nothing(spark, monkeypatch):
    shared = prose(5, 30)
    rows = [(i, f"{prose(100 + i, 20)} {shared} {prose(200 + i, 20)}", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc int")
    whole = {r.doc_id: (r.n_removed, r.kept_sha256, r.doc) for r in repeats.repeat_report(docs).collect()}
    assert whole[0][0] == 0 and all(whole[i][0] >= len(shared) for i in range(1, 40))
    monkeypatch.setattr(repeats, "ONCE_DEALT", 500)
    monkeypatch.setattr(repeats, "TOGETHER", 500)
    again = {r.doc_id: (r.n_removed, r.kept_sha256, r.doc) for r in repeats.repeat_report(docs).collect()}
    assert again == whole


def test_no_repeat_is_ruled_out():
    data = np.frombuffer((prose(1, 80) + prose(2, 80) + prose(1, 80)).encode(), np.uint8)
    text = data.tobytes()
    possible = repeats.may_repeat(data, 100)
    for at in range(len(text) - 99):
        assert possible[at] or text.count(text[at:at + 100]) == 1
    assert not possible.all() and not repeats.may_repeat(data[:50], 100).any()
