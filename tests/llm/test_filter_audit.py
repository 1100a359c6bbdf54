"""The filter audit against a walk through every order, on small made-up rows."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

from martlens.llm import filter_audit

WORDS = [a + b for a in ("ka", "lo", "mi", "re", "su", "ta") for b in ("ba", "do", "fi", "gu", "ner", "pa", "ril", "zo",
                                                                      "ke", "wu", "ya", "xe", "qui", "no", "va", "ti", "hy",
                                                                      "je")]
LONG = " ".join(WORDS[:105])


def failures(row, rows):
    text = row[1] or ""
    words = [w for w in text.replace("\x0b", " ").split(" ") if w.strip("\t\n\r\x0c")]
    found = set()
    if len(words) < 100:
        found.add("A")
    if 100 * len(set(words)) < 80 * len(words):
        found.add("B")
    if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text):
        found.add("C")
    if any(c in "#$%&*|" for c in text):
        found.add("D")
    if any(other[0] < row[0] and (other[1] or "") == text for other in rows):
        found.add("E")
    return found


def brute_force(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, toxic in labels if toxic == 1}
    expected = {}
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], failures(r, rows)) for r in rows if (r[2] or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                shapley[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone),
                    sum(f == {name} for _, f in own), sum(i in good for i, _ in gone),
                    sum(i in toxic for i, _ in gone)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return expected


def audit(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, words int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return {(r[0], r[1], r[2]): list(r[3:]) for r in filter_audit.audit_text_filters(docs, marks).collect()}


def test_audit_equals_a_walk_through_every_order(spark):
    texts = [None, "", LONG, LONG, LONG + " #", LONG.upper(), LONG.upper() + " | ", "one $ TWO", "ka " * 120,
             "KA " * 120 + "&", LONG + "\n", "é ß " * 60, LONG, "KA # ", "KA # ", ""]
    rows = [(i, t, ("en", "de", None, "")[i % 4], "x", 1) for i, t in enumerate(texts)]
    rows += [(3, LONG, "en", "x", 1), (20, "x" * 300_000, "en", None, None)]
    labels = [(i, i % 2, i % 3 % 2) for i in range(12)] + [(4, 1, 1), (None, 1, 1), (5, None, None)]
    assert audit(spark, rows, labels) == brute_force(rows, labels)


def test_audit_of_nothing_has_no_rows_and_missing_labels_lose_nothing(spark):
    assert audit(spark, [], []) == {}
    found = audit(spark, [(1, "a", None, None, None)], [])
    assert len(found) == 600 and found["", "ABCDE", 1] == [0, 1, 0, 1, 0, 0, 120]


def test_intervals_cover_each_order_once():
    for failures_ in range(1, 8):
        ranks = sorted(r for f, _, first, end in filter_audit.removal_intervals(3) if f == failures_
                       for r in range(first, end))
        assert ranks == list(range(6))
