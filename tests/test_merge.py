"""Merging exports into a stored table, on small made-up orders."""

from __future__ import annotations

import tempfile

from martlens.operators.merge import merge_export, merges, read_history, read_merged

SCHEMA = "id string, status string, n int"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merge_adds_replaces_and_keeps_what_it_replaced(spark):
    root = tempfile.mkdtemp(prefix="run-") + "/orders"
    frame = lambda data: spark.createDataFrame(data, SCHEMA)
    schema = frame([]).schema
    assert rows(read_merged(spark, root, schema)) == rows(read_history(spark, root, schema)) == []

    first = frame([("a", "new", 1), ("a", "new", 1), ("b", None, None), ("c", "sent", 3), (None, "lost", 0)])
    assert {r[-1] for r in rows(merge_export(spark, root, first, ["id"]))} == {"inserted"}

    # a gains a value, b stays null, c is missing from the export, A is another key, d has two rows
    second = frame([("a", "done", 1), ("b", None, None), ("A", "new", 1), ("d", "new", 4), ("d", "new", 5),
                    (None, "lost", None)])
    merged = merge_export(spark, root, second, ["id"])
    expected = [("A", "new", 1, "inserted"), ("a", "done", 1, "updated"), ("b", None, None, "unchanged"),
                ("c", "sent", 3, "unchanged"), ("d", "new", 5, "inserted"), (None, "lost", None, "updated")]
    assert rows(merged) == sorted(expected, key=str)
    replaced = [("a", "new", 1, 2), (None, "lost", 0, 2)]
    assert rows(read_history(spark, root, schema)) == sorted(replaced, key=str)

    again = merge_export(spark, root, second, ["id"])
    assert {r[-1] for r in rows(again)} == {"unchanged"}
    assert rows(read_merged(spark, root, schema)) == sorted((r[:-1] for r in expected), key=str)
    assert rows(read_history(spark, root, schema)) == sorted(replaced, key=str)
    assert rows(merges(spark, root).select("version", "inserted", "updated")) == [(1, 4, 0), (2, 2, 2)]

    merge_export(spark, root, frame([("a", "back", 1)]), ["id"])
    assert rows(read_history(spark, root, schema)) == sorted([*replaced, ("a", "done", 1, 3)], key=str)


def test_a_merge_that_stops_before_its_commit_changes_nothing(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-") + "/orders"
    old, new = (spark.createDataFrame([("a", s, 1)], SCHEMA) for s in ("new", "done"))
    merge_export(spark, root, old, ["id"])

    from martlens.operators import merge

    known = merge.merges
    calls = []

    def stop_at_commit(*args):
        calls.append(1)
        if len(calls) > 1:
            raise KeyboardInterrupt
        return known(*args)

    monkeypatch.setattr(merge, "merges", stop_at_commit)
    try:
        merge_export(spark, root, new, ["id"])
    except KeyboardInterrupt:
        pass
    monkeypatch.undo()
    assert len(calls) == 2
    assert rows(read_merged(spark, root, old.schema)) == [("a", "new", 1)]
    assert rows(read_history(spark, root, old.schema)) == []
    merge_export(spark, root, new, ["id"])
    assert rows(read_history(spark, root, old.schema)) == [("a", "new", 1, 2)]
