"""Word counts equal a brute-force count over random texts built from letters,
punctuation, the five separators and look-alike spaces."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from martlens.plans import text

ALPHABET = list("aAbB.,'\"") + [" ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", " ", "é", "😀"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1,
                max_size=60))
def test_word_count_matches_brute_force(spark, texts):
    expected = Counter()
    for t in texts:
        if t is not None:
            expected.update(w for w in re.split("[ \t\n\r\f]+", t) if w)
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.word: r.n for r in text.word_count(df, "text").collect()}
    assert got == dict(expected)
