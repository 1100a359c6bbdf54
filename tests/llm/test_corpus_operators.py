"""Corpus operators against brute force, round trips and planted cases, on small made-up
texts that include nulls, empty and very long texts, repeated rows and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlens.llm import (language_id, likelihood, near_texts, near_vectors, packing, piece_codec,
                          quality, repeats, secret_scan, top_k)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = [a + b for a in "ka lo mi re su ta vo zen".split() for b in "ba do fi gu ner pa ril".split()]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ODD = [None, "", " ", "a", "é\u0000ß 日本", "word " * 30, "\n\n\t", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    changed = base.replace(" ", " new ", 1)
    texts = [*ODD, base, base, changed, prose(2, 40) + " " + base[:400] + " " + prose(3, 40),
             prose(4, 6000), *(prose(k, 60) for k in range(10, 20))]
    rows = [(i, t, "made-up", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, spans string")


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_repeats_equal_brute_force(spark, docs):
    seen, expected = set(), {}
    for i, text in sorted(texts_of(docs).items()):
        data = (text or "").encode()
        cut = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                cut[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        kept = bytes(b for b, c in zip(data, cut) if not c)
        spans = sum(c and (k == 0 or not cut[k - 1]) for k, c in enumerate(cut))
        expected[i] = (len(data), sum(cut), spans, hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in repeats.repeat_report(docs).collect()}
    assert got == expected
    assert repeats.repeat_report(docs.limit(0)).count() == 0


def test_repeats_tell_rows_with_one_id_apart(spark):
    one, two = prose(30, 60), prose(31, 90)
    rows = [(1, one), (1, one), (2, two), (2, "short"), (2, one), (3, two + "."), (4, None), (4, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, str(r.text)) for r in found) == sorted(
        [(1, one), (1, one), (2, two), (2, "short"), (2, ""), (3, "."), (4, "None"), (4, "None")])


def test_a_shared_passage_moves_once():
    text, n = prose(32, 60).encode()[:250], 400
    runs = {"key": np.full(n, 5), "doc": np.arange(n)[::-1], "text": np.zeros(n, np.int64),
            "start": np.full(n, 7), "n": np.full(n, 151)}
    kept, pieces, later = repeats.first_copies(runs, text * n, 100)
    assert pieces == [text] and kept["doc"].tolist() == [0] and kept["start"].tolist() == [7]
    assert sorted(later["doc"]) == list(range(1, n))
    assert set(later["start"]) == {-8} and set(later["n"]) == {151}


def test_secrets_equal_plain_patterns(spark):
    # Made-up credentials for this test; none of them is real.
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    token = "ghp_" + body + secret_scan.checksum62(body)
    texts = [*ODD, 'my Password = "hunter2hunter2" and token:ab', "İ api_key=abcdef123", "AKIA" + "Q1" * 9,
             "id " + "0f" * 15 + " end", f"use {token} or {token[:-1]}!", "secret: deadbeefdeadbeefdeadbeef",
             "tokentoken=abcdefg password password=zzzzzz", "toKen=abcdefgh"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assign = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                        r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
    for r in secret_scan.scan_secrets(rows).collect():
        text = r.text or ""
        base = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        base += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        base += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        joined = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(base))
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), r.text
        assert ("github" in r.spans) == (token in text)
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(rows).collect()}
    assert clean[0] is None and clean[1] == "" and token not in clean[len(ODD) + 4]


def test_piece_codec_equals_the_library():
    import sentencepiece

    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as handle:
        model = handle.read()
    lib, codec = sentencepiece.SentencePieceProcessor(model_proto=model), piece_codec.PieceCodec(model)
    rng = random.Random(5)
    parts = ["a", "th", "in", "tion", " ", "  ", "\n", "é", "日", "😀", "\x01", "--", "==", "1", "▁", "AKIA"]
    texts = [t or "" for t in ODD] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000)]
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == lib.encode(text, add_bos=True, add_eos=True), text
        assert codec.decode(ids) == lib.decode(lib.encode(text)), text


def test_packing_keeps_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs).collect()
    length = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1
              for i, t in texts_of(docs).items()}
    for i, n in length.items():
        pieces = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i)
        assert [p[0] for p in pieces] == list(range(len(pieces))) and sum(p[2] for p in pieces) == n
        assert all(p[2] == 1024 for p in pieces[1:])
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024
    assert len(sequences) <= -(-sum(length.values()) // 1024) + 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_token_ids_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    texts = [*ODD, "a <|endoftext|> b<|endoftext|>\n\n c", "it's  1234  x \u3000 \u0085 z", "e\u0301 \U0001f600\u200d!"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in packing.token_pieces(rows, capacity=10 ** 6).collect():
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, packing.END_ID]
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), texts[r.doc_id]


def test_crossover_keeps_the_pieces():
    counts = packing.Counter({700: 5, 300: 9, 400: 3, 24: 4})
    first = packing.best_fit(packing.Counter(), counts, 1024)
    child = packing.crossover(first, first, counts, 1024, random.Random(1))
    packed = packing.Counter()
    for pattern, copies in child.items():
        assert sum(pattern) <= 1024
        for size in pattern:
            packed[size] += copies
    assert packed == counts


def test_near_texts_equal_all_pairs(spark, docs):
    sets = {}
    for i, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    low = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low[a] = low[b] = min(low[a], low[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_texts.near_texts(docs).collect()}
    assert got == {i: (len(s), low[i], low[i] == i) for i, s in sets.items()}


def test_copies_of_copies_stay_connected(spark):
    """The second copies are near the first ones, but not near the text that all stem from."""
    base = [f"w{i}" for i in range(100)]
    rows = [(0, " ".join(base))]
    for k in range(1, 41):
        first = base[:-12] + [f"end{k}x{i}" for i in range(12)]
        second = [f"start{k}x{i}" for i in range(12)] + first[12:]
        rows += [(k, " ".join(first)), (100 + k, " ".join(second))]
    got = near_texts.near_texts(spark.createDataFrame(rows + rows[:5], "doc_id long, text string")).collect()
    assert len(got) == len(rows) + 5
    assert {r.component_id for r in got} == {0}


def test_rarest_shingles_find_every_near_pair(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(1, 1000, 60)
    sets = {i: {int(x) for x in np.where(rng.random(60) < rng.choice([0.05, 0.1, 0.3]),
                                         rng.integers(1, 1000, 60), base)[:rng.integers(50, 61)]}
            for i in range(80)}
    table = spark.createDataFrame([(i, i % 3, sorted(s)) for i, s in sets.items()],
                                  "doc_id long, component long, shingles array<long>")
    want = {(a, b) for a in sets for b in sets if a < b and a % 3 != b % 3
            and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    pairs = near_texts.rarest_shared(table, 0.75)
    assert want and {tuple(r) for r in near_texts.confirmed(pairs, table, 0.75).collect()} == want


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.vstack([base, base[:20] + 0.1 * rng.normal(size=(20, 16)),
                                                                    base[:5]]))]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1),
           (904, [None] * 16, 0), (905, base[0].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    linked = {i: {j for j in unit if j != i and i % 2 == j % 2 and unit[i] @ unit[j] >= 0.93} for i in unit}
    got = {r.vec_id: r for r in near_vectors.near_vectors(table, tile_rows=16).collect()}
    assert {i: got[i].n_links for i in unit} == {i: len(s) for i, s in linked.items()}
    assert all(got[i].n_links == 0 and got[i].kept for i, _, _ in odd)
    assert all(got[i].component_id == got[j].component_id <= min(i, j) for i in linked for j in linked[i])

    found = top_k.top_k(table, table.where("vec_id % 20 = 0"), k=5, block_rows=30, block_queries=3).collect()
    whole = {i: np.floor(64 * np.array(v)) for i, v in [(i, v) for i, v, _ in rows] + [
        (902, [0.0] * 16), (905, base[0].tolist())]}
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == best


def test_language_and_quality_learn_held_out_texts(spark):
    # Two made-up languages, and texts whose words repeat as the low-quality ones.
    other = str.maketrans("aeiou", "äöüyw")
    texts = [(i, prose(i, 60).translate(other) if i % 2 else prose(i, 60), "xx" if i % 2 else "yy")
             for i in range(160)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    net = language_id.fit(docs.where("doc_id < 120"))
    found = language_id.predict_language(docs.where("doc_id >= 120"), net).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 38
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.predict_language(odd, net).collect()} == {"und"}

    bad = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 1, F.repeat(F.lit("KABA!! "), 70))
                          .otherwise(F.col("text")))
    labels = bad.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.fit(labels.where("doc_id < 120"), bad)
    scores = quality.score_quality(bad.where("doc_id >= 120"), model).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 2 == 0) for r in scores)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())


def test_likelihood_prefers_texts_like_the_corpus(spark):
    rng = random.Random(2)
    chain = {w: rng.sample(WORDS, 2) for w in WORDS}

    def follow(seed):
        pick, word, out = random.Random(seed), WORDS[seed % len(WORDS)], []
        for _ in range(300):
            out.append(word)
            word = pick.choice(chain[word])
        return " ".join(out)

    rows = [(i, follow(i)) for i in range(150)]
    weights = likelihood.train(spark.createDataFrame(rows, "doc_id long, text string").repartition(2))
    shuffled = " ".join(random.Random(1).sample(follow(500).split(), 300))
    test = spark.createDataFrame([(1, follow(500)), (2, shuffled), (3, None), (4, "\n")], "doc_id long, text string")
    got = {r.doc_id: r for r in likelihood.score_likelihood(test, weights).collect()}
    assert got[1].log_likelihood > got[2].log_likelihood
    assert got[3].n_words == got[4].n_words == 0 and got[3].mean_log_likelihood is None


def test_every_word_has_its_own_likelihood(spark, monkeypatch):
    # About 1,000 of the 1,500 words are common here, so that all kinds of words occur.
    monkeypatch.setattr(likelihood, "COMMON", 6300)
    rng = random.Random(3)
    counts = {f"w{k}": 1 + 3000 // (k + 1) for k in range(1500)}
    words = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    rows = [(i, " ".join(words[i:i + 100])) for i in range(0, len(words), 100)]
    model = likelihood.train(spark.createDataFrame(rows, "doc_id long, text string"))
    assert likelihood.OWN < len(model[1].common) == len(counts) - model[1].rare.count() < len(counts)
    # The probabilities of all words at one place add up to one, but for words never seen.
    alone = spark.createDataFrame([(w,) for w in [*counts, "w1400", "unseen"]], "text string")
    got = {r.text: r.log_likelihood for r in likelihood.score_likelihood(alone, model).collect()}
    assert len(got) == len(counts) + 1
    assert 0.9 < sum(np.exp(got[w]) for w in counts) <= 1.0001
    # Words of one class differ by their counts.
    names, classes = [*counts, "unseen"], {}
    for word, h in zip(names, likelihood.WordHasher()([" ".join(names)])[0]):
        if h not in model[1].own:
            classes.setdefault(h >> np.uint64(56), []).append(got[word] - np.log(counts.get(word, 0) + 1))
    assert len(classes) > 100 and all(np.ptp(v) < 1e-3 for v in classes.values())


def test_every_word_is_predicted_in_one_round():
    counts = np.array([1000, 0, 1, 500])
    rounds = [likelihood.targets(counts, turn, 3) for turn in range(3)]
    assert sorted(np.concatenate(rounds)) == list(range(1501)) and min(map(len, rounds)) > 400


def test_likelihood_gradient_equals_differences():
    rng = np.random.default_rng(0)
    flat = likelihood.first_weights().astype(np.float64)
    ids, around = likelihood.contexts(rng.integers(0, 2 ** 60, 40).astype(np.uint64), np.array([25, 15]))
    gradient = likelihood.gradient(flat, ids, around)
    for at in [*np.flatnonzero(gradient)[::4000], len(flat) - 1]:
        step = np.zeros_like(flat)
        step[at] = 1e-3
        up, down = (-likelihood.log_probabilities(flat + s, ids, around).mean() for s in (step, -step))
        assert abs((up - down) / 2e-3 - gradient[at]) < 1e-3
