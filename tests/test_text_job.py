"""The whole text job: counts stored as text, read back exactly, total
written as one line and replaced on a second run."""

from __future__ import annotations

import os
import tempfile

from martlens.plans import text

# Made-up lines with commas, quotes, tabs, CR LF and a vertical tab.
LINES = ['The "quoted, word" and the\tother', "there, there\r\nBathe, bathe,", "x\x0by the",
         "", "   "]


def test_counts_round_trip_and_total(spark):
    root = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(root, "input.txt"), "w", encoding="utf-8", newline="") as handle:
        handle.write("\n".join(LINES))
    df = spark.createDataFrame([(line,) for line in LINES], "value string")
    expected = {r.word: r.n for r in text.word_count(df, "value").collect()}
    got = text.term_total_file_job(spark, f"{root}/input.txt", f"{root}/counts",
                                   f"{root}/result", "THE").collect()
    assert got[0].total == sum(n for w, n in expected.items() if "the" in w.lower())
    back = {r.word: r.n for r in text.read_counts(spark, f"{root}/counts").collect()}
    assert back == expected
    again = text.term_total_file_job(spark, f"{root}/input.txt", f"{root}/counts2",
                                     f"{root}/result", "zzz").collect()
    assert [r.total for r in again] == [0]
