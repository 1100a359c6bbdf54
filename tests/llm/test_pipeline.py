"""Every stage of the corpus pipeline on made-up documents with planted cases."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus_operators import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "made-up", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def texts_of(docs):
    assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    rows = docs.collect()
    assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
    return {r.doc_id: r.text for r in rows}


def test_stages_stand_in_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality", "near_duplicates", "repeated_passages", "secrets", "packing"]


def test_low_quality_goes(spark, tmp_path):
    junk = "click here buy now !!! $$$ free free "
    docs = table(spark, [prose(i, 80) if i % 2 else junk * 8 + str(i) for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(160)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = texts_of(corpus_pipeline.keep_good(spark, docs, str(tmp_path)))
    assert {i for i in kept if i >= 160} == set(range(161, 200, 2))


def test_one_near_duplicate_stays(spark):
    base = prose(1, 200)
    docs = table(spark, [prose(2, 50), base, base + " end", base, None, "", prose(3, 50)])
    assert sorted(texts_of(corpus_pipeline.keep_one_of_each(spark, docs, ""))) == [0, 1, 4, 5, 6]


def test_repeated_passages_go(spark):
    shared = prose(4, 60)
    docs = table(spark, [shared, prose(5, 30) + "\n" + shared + "\n" + prose(6, 30), None])
    left = texts_of(corpus_pipeline.cut_repeats(spark, docs, ""))
    assert left == {0: shared, 1: prose(5, 30) + "\n\n" + prose(6, 30), 2: None}


def test_secrets_are_masked(spark):
    secret = "Zx81kQ" * 4  # invented for this test
    docs = table(spark, [f"before password = {secret} after", prose(7, 20), None])
    left = texts_of(corpus_pipeline.mask_secrets(spark, docs, ""))
    assert secret not in left[0] and left[0].startswith("before ") and left[0].endswith(" after")
    assert left[1] == prose(7, 20)


def test_sequences_are_filled_without_gaps(spark):
    docs = table(spark, [prose(8, 3000), "short", None])
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    assert {p.doc_id for p in pieces} == {0, 1, 2}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 1024
