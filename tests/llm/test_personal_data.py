"""Personal data against plain patterns, and the character tagger against brute force and
held-out windows. All personal data here is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from martlens.llm import char_tagger, personal_data
from martlens.llm.personal_data import BASE, KINDS, luhn

PATTERNS = [re.compile(p) for p in (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == 3 and 8 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_exact_spans_equal_plain_patterns():
    rng, hits = random.Random(1), [0] * 4
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "1", "25", "300", "007", "(", ")", "é", "x@y.z", "1.2.3.4",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (743) 555-3824", "+49", "_", "%", "٣"]
    for _ in range(30_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        found = personal_data.base_spans(text)
        assert found == plain_spans(text), text
        for kind, _, _ in found:
            hits[kind] += 1
    assert min(hits) > 500


@pytest.mark.parametrize("text", ["a" * 2_000_000, "1" * 2_000_000, "a@" * 500_000, "+1" + " " * 2_000_000,
                                  "1." * 500_000, "1-" * 500_000])
def test_long_runs_take_linear_time(text):
    assert all(kind == 1 for kind, _, _ in personal_data.base_spans(text))


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112") and luhn("79927398713")


def test_decoding_finds_the_best_path():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(0, 2, (5, 3, 40)).astype(np.float32), rng.normal(0, 1, (3, 3)).astype(np.float32)
    scores[:, 0, 20:] += 9
    found = char_tagger.decode(scores, moves)
    value = lambda path, b: (sum(scores[t, k, b] for t, k in enumerate(path))
                             + sum(moves[i, j] for i, j in zip(path, path[1:])))
    for b in range(40):
        assert tuple(found[:, b]) == max(product(range(3), repeat=5), key=lambda p: value(p, b))


def test_gradients_equal_differences():
    rng = np.random.default_rng(3)
    wide = char_tagger.EMBEDDING + char_tagger.HIDDEN + 1
    params = [rng.normal(0, 0.4, s).astype(np.float32) for s in (
        (char_tagger.CHARACTERS, char_tagger.EMBEDDING), (4 * char_tagger.HIDDEN, wide),
        (4 * char_tagger.HIDDEN, wide), (3, 2 * char_tagger.HIDDEN + 1), (3, 3))]
    ids, tags = rng.integers(0, 9, (4, 2)).astype(np.uint8), rng.integers(0, 3, (4, 2))

    def loss():
        scores, moves = char_tagger.CharTagger(*params).scores(ids).astype(float), params[4].astype(float)
        total = 0.0
        for b in range(2):
            value = lambda p: sum(scores[t, k, b] for t, k in enumerate(p)) + sum(moves[i, j] for i, j in zip(p, p[1:]))
            total += np.log(sum(np.exp(value(p)) for p in product(range(3), repeat=4))) - value(tags[:, b])
        return total

    for param, grad in zip(params, char_tagger._gradients(params, ids, tags)):
        for place in [np.unravel_index(np.abs(grad).argmax(), grad.shape), (1, 1)]:
            old, ends = param[place], []
            for shift in (0.01, -0.01):
                param[place] = old + shift
                ends.append(loss())
            param[place] = old
            assert abs((ends[0] - ends[1]) / 0.02 - grad[place]) < 0.02 + 0.02 * abs(grad[place])


def prose(rng, n):
    words = ["the", "of", "token", "year", "3", "1998", "a1b2", "(see", "it.", "and,", "home", "late"]
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    known = ["jo.19@mail5.example.com", "10.1.2.3", "+1 (743) 555-3824", ""]
    rows = [(i, f"{prose(rng, 60)} {known[i % 4]} {prose(rng, 20)}", "x") for i in range(900)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


@pytest.fixture(scope="module")
def tagger(corpus):
    return personal_data.fit(corpus)


def test_network_finds_other_spellings_across_windows(tagger):
    rng, found, planted = random.Random(9), 0, 0
    step = char_tagger.WINDOW - 2 * char_tagger.MARGIN
    for n in range(120):
        before = prose(rng, 300)[:step * (1 + n % 3) + char_tagger.MARGIN - 12] + " "
        new = ["(743) 555-3824", "jo (at) mail dot example dot com", "2001:db8:85a3:8d3:1319:8a2e:370:7348"][n % 3]
        text = before + new + " " + prose(rng, 60)
        spans = personal_data.merged_spans(text, tagger.tag([text])[0])
        planted += 1
        found += any(text[start:end] == new for _, start, end in spans)
    assert found > 0.8 * planted
    clean = [prose(rng, 400) for _ in range(60)]
    assert sum(len(personal_data.merged_spans(t, g)) for t, g in zip(clean, tagger.tag(clean))) <= 1


def test_scan_reports_every_row(spark, tagger):
    texts = [None, "", "jo@example.com", "jo@example.com", "é 10.0.0.1, +1 (743) 555-3824", "word " * 100_000 + "a@b.cd"]
    rows = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string, n_ip int")
    for net in (tagger, None):
        for r in personal_data.scan_personal_data(rows, net).collect():
            base = plain_spans(texts[r.doc_id] or "")
            joined = ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in base)
            assert r.spans.startswith(joined) and r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
            assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == b for k, _, _ in base) for b in range(len(BASE))]
    empty = rows.limit(0)
    assert personal_data.fit(empty) is None and personal_data.scan_personal_data(empty, None).count() == 0
