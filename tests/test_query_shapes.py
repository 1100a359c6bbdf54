"""Query texts reduced to their shape."""

from __future__ import annotations

import pytest

from martlens.plans.query_log import query_shape_costs

LOG = "type string, query string, query_duration_ms long, memory_usage long, read_rows long, read_bytes long"
CASES = {
    "SELECT  *\n FROM T1 WHERE a = 'it''s' AND b=12.50 ;": "select * from t1 where a = ? and b=?",
    "select 'open ; text, 'x": "select ?x",
    "select 'never closed, (1, 2": "select ?",
    "insert into t values (1, 'a', 2.5),( 3 ,'b''',4 ) , (5,'',6)": "insert into t values(?)",
    "x in (1)": "x in(?)",
    "a1 = 1a + 1_0 - 7": "a1 = 1a + 1_0 - ?",
    "v = 1.2.3, É = 5": "v = ?.?,É = ?",
    " ;; ": "",
    "f( ) , g (1 , 2)\t;": "f(),g(?)",
    "''''''": "?",
}


def shapes(spark, texts):
    rows = [("QueryFinish", t, i, 0, 0, 0) for i, t in enumerate(texts)]
    return {r.total_duration_ms: r.shape for r in query_shape_costs(spark.createDataFrame(rows, LOG)).collect()}


@pytest.mark.parametrize("text", CASES)
def test_shape(spark, text):
    assert list(shapes(spark, [text]).values()) == [CASES[text]]


def test_lists_of_any_length_and_many_quotes(spark):
    many = 200_000
    texts = ["insert into t values " + ", ".join(["(1, 'a')"] * many), "in (" + "5 ,  " * many + "5)",
             "'" + "''" * many + "'"]
    assert list(shapes(spark, texts).values()) == ["insert into t values(?)", "in(?)", "?"]


def test_costs_cover_every_ended_query(spark):
    rows = [("QueryStart", "select 1", 0, 0, 0, 0), ("QueryFinish", "select 1", 5, 70, 3, 0),
            ("QueryFinish", "SELECT 22", 6, 50, 4, 0), ("ExceptionWhileProcessing", "select 'x'", 1, 90, 0, 0)]
    got = [tuple(r) for r in query_shape_costs(spark.createDataFrame(rows, LOG)).collect()]
    assert got == [("select ?", 2, 1, 12, 7, 90)]
