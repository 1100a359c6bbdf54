"""Masked pseudo-likelihood of documents.

Every word has a probability given the two words on either side of it; a document's
log-probabilities, summed over its words, say how well it fits the corpus.

All words of the corpus are counted. The most frequent ones have an id of their own, and
each of the others belongs to a class with an id. A small network predicts the id from the
ids around it, in two levels: the group of an id, then the id within its group. Within its
class a word has the share of its count, so the probabilities of all words add up to one.
The table of counts stays in Spark. Only words too frequent to be joined travel with the tasks.

Training covers the whole corpus. In every round each task starts from the shared
weights, trains on its share of the words of all its documents, and the tasks' weights are
averaged by the words they saw. Every word is predicted in one of the rounds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.frames import add_columns, bound_arrow_batches, text_chunks
from martlens.llm.words import MIX, WordHasher
from martlens.session import checkpointed

GROUPS, MEMBERS, VECTOR, HIDDEN = 32, 32, 12, 24
WORDS = GROUPS * MEMBERS
#: Ids of the word classes; a word's class is the first byte of its hash. The other ids, OWN
#: of them, stand for one frequent word each.
CLASSES = 256
OWN = WORDS - CLASSES
#: A word is common if it makes up one in so many words, so there are never more of them.
COMMON = 1 << 20
AROUND = (-2, -1, 1, 2)
SHAPES = [(WORDS + 1, VECTOR), (len(AROUND) * VECTOR, HIDDEN), (HIDDEN,), (HIDDEN + 1, GROUPS),
          (GROUPS, HIDDEN + 1, MEMBERS)]


def unpack(flat: np.ndarray) -> list[np.ndarray]:
    """Views of the weights: word vectors (the last one stands beyond a text's ends), hidden
    layer and its bias, group layer, and one member layer for each group."""
    parts, at = [], 0
    for shape in SHAPES:
        size = int(np.prod(shape))
        parts.append(flat[at:at + size].reshape(shape))
        at += size
    return parts


def first_weights(seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.concatenate([rng.normal(0, 0.1 if len(s) == 3 else s[0] ** -0.25 * 0.3, s).ravel()
                           for s in SHAPES]).astype(np.float32)


@dataclass
class Vocabulary:
    """``own``: sorted hashes of the words with an id of their own. ``common`` and ``times``:
    sorted hashes and counts of all common words. ``room``: for each class, its words'
    counts, one more for each word, and one for all words that the corpus lacks. ``rare``:
    the table of the other words (``word``, ``n``)."""
    own: np.ndarray
    common: np.ndarray
    times: np.ndarray
    room: np.ndarray
    rare: DataFrame


def find(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash in the sorted ``words``, or -1."""
    if not len(words):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, -1)


def count_words(docs: DataFrame, text_col: str = "text") -> Vocabulary:
    """The vocabulary of all texts."""
    bound_arrow_batches(docs.sparkSession)

    def count(batches):
        hasher = WordHasher()
        for batch in batches:
            for texts in text_chunks(batch.column(0)):
                words, n = np.unique(hasher(texts)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)],
                                                 names=["word", "n"])

    counts = checkpointed(docs.select(text_col).mapInArrow(count, "word bigint, n bigint")
                          .groupBy("word").agg(F.sum("n").alias("n")))
    room, total = np.ones(CLASSES), 0
    for r in (counts.groupBy(F.shiftrightunsigned("word", 56).alias("class"))
              .agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()):
        room[r["class"]] += r.n + r.words
        total += r.n
    is_common = F.col("n") >= total / COMMON
    found = counts.where(is_common).toArrow()
    common, times = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(common)
    common, times = common[order], times[order]
    most = np.sort(np.argsort(-times, kind="stable")[:OWN])
    np.subtract.at(room, (common[most] >> np.uint64(56)).astype(int), times[most] + 1)
    return Vocabulary(common[most], common, times, room, counts.where(~is_common))


def contexts(hashes: np.ndarray, counts: np.ndarray, own: np.ndarray = np.zeros(0, np.uint64)
             ) -> tuple[np.ndarray, np.ndarray]:
    """Each word's id and the ids around it, where texts have ``counts`` words each."""
    ids = find(own, hashes)
    ids = np.where(ids < 0, OWN + (hashes >> np.uint64(56)).astype(np.int32), ids).astype(np.int32)
    reach, n = max(AROUND), len(counts)
    padded = np.full(len(ids) + reach * (n + 1), WORDS, np.int32)
    place = np.arange(len(ids)) + reach * (1 + np.repeat(np.arange(n), counts))
    padded[place] = ids
    return ids, np.stack([padded[place + k] for k in AROUND], axis=1)


def _hidden(params, around):
    vectors, weight, bias, *_ = params
    x = vectors[around].reshape(len(around), -1)
    h = np.ones((len(x), HIDDEN + 1), np.float32)
    h[:, :-1] = np.tanh(x @ weight + bias)
    return x, h


def _log_chosen(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log-softmax of each column of ``x`` in its row ``chosen``. Overwrites ``x``."""
    x -= x.max(axis=0)
    found = x[chosen, np.arange(len(chosen))]
    return found - np.log(np.exp(x, out=x).sum(axis=0))


def _softmax_error(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The softmax of each column of ``x`` less 1 in its row ``chosen``, in place of ``x``."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    x[chosen, np.arange(len(chosen))] -= 1
    return x


def _groups(ids: np.ndarray):
    """Each group that occurs, and the range of its words in the sorted ``ids``."""
    bounds = np.searchsorted(ids, np.arange(GROUPS + 1) * MEMBERS)
    return [(g, slice(a, b)) for g, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]


def log_probabilities(flat: np.ndarray, ids: np.ndarray, around: np.ndarray) -> np.ndarray:
    """The log-probability of each id given the ids around it."""
    params, order = unpack(flat), np.argsort(ids, kind="stable")
    ids = ids[order]
    _, h = _hidden(params, around[order])
    found = _log_chosen(params[3].T @ h.T, ids // MEMBERS)
    for g, part in _groups(ids):
        found[part] += _log_chosen(params[4][g].T @ h[part].T, ids[part] % MEMBERS)
    out = np.empty_like(found)
    out[order] = found
    return out


def gradient(flat: np.ndarray, ids: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Gradient of the mean negative log-probability."""
    params, grad, n = unpack(flat), np.zeros_like(flat), len(ids)
    d_vectors, d_weight, d_bias, d_group, d_member = unpack(grad)
    order = np.argsort(ids, kind="stable")
    ids, around = ids[order], around[order]
    x, h = _hidden(params, around)
    error = _softmax_error(params[3].T @ h.T, ids // MEMBERS)
    d_group[:] = (error @ h).T / n
    d_h = error.T @ params[3].T
    for g, part in _groups(ids):
        error = _softmax_error(params[4][g].T @ h[part].T, ids[part] % MEMBERS)
        d_member[g] = (error @ h[part]).T / n
        d_h[part] += error.T @ params[4][g].T
    d_raw = d_h[:, :-1] * (1 - h[:, :-1] ** 2) / n
    d_weight[:], d_bias[:] = x.T @ d_raw, d_raw.sum(axis=0)
    d_x, near = (params[1] @ d_raw.T).reshape(len(AROUND), VECTOR, n), around.T.ravel()
    for k in range(VECTOR):
        d_vectors[:, k] = np.bincount(near, d_x[:, k].ravel(), minlength=WORDS + 1)
    return grad


def targets(counts: np.ndarray, turn: int, rounds: int) -> np.ndarray:
    """The words to predict in round ``turn``, where texts have ``counts`` words each. A word's
    round follows from its place in its text, so it has one however texts are batched."""
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.flatnonzero(((place + 1).astype(np.uint64) * MIX >> np.uint64(40)) % np.uint64(rounds) == turn)


def train(docs: DataFrame, text_col: str = "text", rounds: int = 2, batch: int = 4096,
          rate: float = 0.02) -> tuple[np.ndarray, Vocabulary]:
    """Weights trained on every word of every document, and the vocabulary of all documents."""
    vocabulary = count_words(docs, text_col)
    weights, own = first_weights(), vocabulary.own
    for turn in range(rounds):
        start, speed = weights, rate / (1 + turn)

        def learn(batches, start=start, speed=speed, turn=turn):
            flat, hasher, rng = start.copy(), WordHasher(), np.random.default_rng(turn)
            first, second, step, seen = np.zeros_like(flat), np.zeros_like(flat), 0, 0
            for table in batches:
                for texts in text_chunks(table.column(0), 1_000_000):
                    hashes, n_words = hasher(texts)
                    ids, around = contexts(hashes, n_words, own)
                    masked = rng.permutation(targets(n_words, turn, rounds))
                    for at in range(0, len(masked), batch):
                        pick = masked[at:at + batch]
                        g = gradient(flat, ids[pick], around[pick])
                        step += 1
                        first += 0.1 * (g - first)
                        second += 0.001 * (g * g - second)
                        flat -= (speed / (1 - 0.9 ** step) * first
                                 / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8))
                    seen += len(masked)
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat), dtype=np.int32)),
                     pa.array(flat.astype(np.float64) * seen),
                     pa.array(np.full(len(flat), seen, np.int64))], names=["place", "value", "seen"])

        mean = (docs.select(text_col).mapInArrow(learn, "place int, value double, seen bigint")
                .groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")))
        # One number for each weight of the network, whatever the corpus.
        for r in mean.collect():
            if weights is start:
                weights = start.copy()
            weights[r.place] = r.value
    return weights, vocabulary


def _rare_shares(docs: DataFrame, vocabulary: Vocabulary, text_col: str) -> DataFrame:
    """``_key, _rare``: for each text, by its hash, the summed logarithms of its rare words'
    counts, each plus one. A word that the corpus lacks adds the logarithm of one, so no row."""
    common = vocabulary.common

    def find_rare(batches):
        hasher = WordHasher()
        for batch in batches:
            keys, at = batch.column(0).to_numpy(), 0
            for texts in text_chunks(batch.column(1)):
                hashes, n_words = hasher(texts)
                rare = np.flatnonzero(find(common, hashes) < 0)
                text = np.repeat(np.arange(at, at + len(texts)), n_words)[rare]
                at += len(texts)
                order = np.lexsort((hashes[rare], text))
                text, word = text[order], hashes[rare][order]
                new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (word != np.roll(word, 1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[text[new]]), pa.array(word[new].view(np.int64)),
                     pa.array(np.diff(new, append=len(word)))], names=["_key", "word", "times"])

    # Equal texts have one key, and each of their words counts once for it.
    return (docs.where(F.col(text_col).isNotNull()).select(F.xxhash64(text_col), text_col)
            .mapInArrow(find_rare, "_key bigint, word bigint, times bigint")
            .join(vocabulary.rare, "word").groupBy("word", "_key")
            .agg(F.max(F.col("times") * F.log(F.col("n") + 1)).alias("part"))
            .groupBy("_key").agg(F.sum("part").alias("_rare")))


def score_likelihood(docs: DataFrame, model: tuple[np.ndarray, Vocabulary],
                     text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``log_likelihood`` (summed over all words of the text) and
    ``mean_log_likelihood``. A null text or one without words has 0 words, a sum of 0 and
    no mean."""
    weights, vocabulary = model
    own, common = vocabulary.own, vocabulary.common
    log_times, log_room = np.log(vocabulary.times + 1.0), np.log(vocabulary.room)

    def make():
        hasher = WordHasher()

        def compute(batch):
            counts, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
            for texts in text_chunks(batch.column(text_col), 1_000_000):
                hashes, n_words = hasher(texts)
                ids, around = contexts(hashes, n_words, own)
                logs = np.concatenate([np.zeros(1), *(
                    log_probabilities(weights, ids[i:i + 8192], around[i:i + 8192])
                    for i in range(0, len(ids), 8192))])
                shared = np.flatnonzero(ids >= OWN)
                place = find(common, hashes[shared])
                logs[shared + 1] -= log_room[ids[shared] - OWN]
                logs[shared[place >= 0] + 1] += log_times[place[place >= 0]]
                logs, ends = logs.cumsum(), np.cumsum(n_words)
                counts.append(n_words)
                sums.append(logs[ends] - logs[ends - n_words])
            return {"n_words": pa.array(np.concatenate(counts)),
                    "log_likelihood": pa.array(np.concatenate(sums))}

        return compute

    scored = add_columns(docs.withColumn("_key", F.xxhash64(text_col)), make,
                         "n_words bigint, log_likelihood double")
    total = F.col("log_likelihood") + F.coalesce("_rare", F.lit(0.0))
    return (scored.join(_rare_shares(docs, vocabulary, text_col), "_key", "left")
            .withColumn("log_likelihood", total)
            .withColumn("mean_log_likelihood", F.when(
                F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
            .drop("_key", "_rare"))
