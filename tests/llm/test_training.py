"""What the trained operators learn from, and a document score recomputed word by word."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlens.llm import language_id, likelihood, quality, queries
from tests.llm.test_corpus_operators import prose


def test_one_passage_deep_in_a_long_text_explains_its_label(spark):
    shout = "KABA!! " * 73
    rows = [(i, prose(i, 3000)) for i in range(80)]
    rows = [(i, t[:8000 + 97 * i] + shout + t[8000 + 97 * i:] if i % 2 else t) for i, t in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.fit(labels.where("doc_id < 60"), docs)
    scores = quality.score_quality(docs.where("doc_id >= 60"), model).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scores) >= 18


def test_all_windows_of_a_text_are_learned(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language_id, "train", lambda rows, labels, languages: seen.append(rows))
    docs = spark.createDataFrame([(1, "ab " * 1000, "xx"), (2, "c", "yy"), (3, None, "yy"), (4, "d", None)],
                                 "doc_id long, text string, lang string")
    language_id.fit(docs)
    assert len(seen[0]) == -(-3000 // language_id.WINDOW) + 1


def test_held_out_rows_change_no_score(spark, tmp_path):
    rows = [(i, prose(i, 40) if i % 2 else "KABA!! " * 40, "xx" if i % 2 else "yy") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marks = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    crc = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    found = []
    for name in ("one", "two"):
        held_lang, held_mark = (crc % 4 == 2, crc % 5 == 0) if name == "two" else (F.lit(False), F.lit(False))
        docs.withColumn("lang", F.when(held_lang, "zz").otherwise(F.col("lang"))).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        marks.withColumn("quality", F.when(held_mark, 1 - F.col("quality")).otherwise(F.col("quality"))).write.parquet(f"{tmp_path}/{name}/labels.parquet")
        found.append([sorted(map(tuple, job(spark, f"{tmp_path}/{name}").collect()))
                      for job in (queries.quality_job, queries.languages_job)])
    assert found[0] == found[1]


def test_a_document_score_is_the_sum_over_its_words(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(150))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    weights, vocabulary = likelihood.train(docs)
    words = rows[3][1].split()
    counts = {}
    for _, text in rows:
        for w in text.split():
            counts[w] = counts.get(w, 0) + 1
    one_hash = lambda w: likelihood.WordHasher()([w])[0][0]
    own = {h: i for i, h in enumerate(vocabulary.own.tolist())}
    number = lambda w: own.get(int(one_hash(w)), likelihood.OWN + (int(one_hash(w)) >> 56))
    ids, total = [number(w) for w in words], 0.0
    for k, w in enumerate(words):
        around = [ids[k + d] if 0 <= k + d < len(ids) else likelihood.WORDS for d in likelihood.AROUND]
        total += likelihood.log_probabilities(weights, np.array([ids[k]]), np.array([around]))[0]
        if ids[k] >= likelihood.OWN:
            total += np.log((counts[w] + 1) / vocabulary.room[ids[k] - likelihood.OWN])
    got = likelihood.score_likelihood(docs, (weights, vocabulary)).where("doc_id = 3").first()
    assert got.n_words == 150 and got.log_likelihood == pytest.approx(total, rel=1e-4)
