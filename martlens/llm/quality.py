"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is encoded
from its byte patterns; a gated attention layer learns which passages decide, and the
attention-weighted mean of the encodings is scored. The model is trained in numpy on a
bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.frames import add_columns, text_chunks

PASSAGE, HIDDEN, GATE, GRAM_BINS = 512, 32, 16, 1024


def _byte_classes() -> np.ndarray:
    """Class of each byte: padding, lower, upper, digit, other letters, white space, and
    one class for each common sign; other signs share one."""
    table = np.full(256, 6, np.int32)
    table[0] = 0
    table[97:123], table[65:91], table[48:58], table[128:] = 1, 2, 3, 4
    table[[9, 10, 13, 32]] = 5
    for k, sign in enumerate("\n.,!?|#*&%$-_=:;\"'()[]{}<>/\\@"):
        table[ord(sign)] = 7 + k
    return table


CLASSES = _byte_classes()
N_CLASSES = int(CLASSES.max()) + 1
FEATURES = N_CLASSES ** 2 + 1


def passages(text: str) -> np.ndarray:
    """The UTF-8 bytes of ``text`` in rows of PASSAGE, the last one padded with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    rows = np.zeros((max(1, -(-len(data) // PASSAGE)), PASSAGE), np.uint8)
    rows.reshape(-1)[:len(data)] = data
    return rows


def encode(rows: np.ndarray) -> np.ndarray:
    """Features of passages: how often each pair of byte classes meets, and how many
    different byte sequences the passage has for its length."""
    n, classes = len(rows), CLASSES[rows]
    base = np.arange(n, dtype=np.int32)[:, None]
    pairs = classes[:, :-1] * N_CLASSES + classes[:, 1:] + base * N_CLASSES ** 2
    shares = np.bincount(pairs.ravel(), minlength=n * N_CLASSES ** 2).reshape(n, -1)
    size = np.maximum((rows != 0).sum(axis=1), 1)[:, None]
    shares = np.sqrt(shares / size, dtype=np.float32)
    shares[:, 0] = 0  # padding next to padding
    wide = rows.astype(np.uint32)
    grams = (wide[:, :-4] + wide[:, 1:-3] * 131 + wide[:, 2:-2] * 17161
             + wide[:, 3:-1] * 2248091 + wide[:, 4:] * 294499921) * np.uint32(2654435761)
    grams = (grams >> np.uint32(22)).astype(np.int32) + base * GRAM_BINS
    seen = np.bincount(grams.ravel(), minlength=n * GRAM_BINS).reshape(n, -1) > 0
    variety = seen.sum(axis=1, keepdims=True) / (GRAM_BINS * -np.expm1(-size / GRAM_BINS))
    return np.hstack([shares, variety.astype(np.float32)])


@dataclass
class BagModel:
    """``w, b`` encode a passage; ``v, u, a`` are the attention's value, gate and weight;
    ``c, d`` score the weighted mean."""
    params: list[np.ndarray]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.params[0] + self.params[1])

    def forward(self, h: np.ndarray, starts: np.ndarray, bag: np.ndarray):
        _, _, v, u, a, c, d = self.params
        t, s = np.tanh(h @ v), 1 / (1 + np.exp(-(h @ u)))
        e = (t * s) @ a
        e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        attention = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(attention[:, None] * h, starts)
        return t, s, attention, z, 1 / (1 + np.exp(-(z @ c + d[0])))

    def score(self, counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag of ``counts`` consecutive passages."""
        h = np.concatenate([self.hidden(encode(rows[i:i + 256])) for i in range(0, len(rows), 256)])
        starts = np.cumsum(counts) - counts
        return self.forward(h, starts, np.repeat(np.arange(len(counts)), counts))[-1]


def train(bags: list[np.ndarray], labels: np.ndarray, steps: int = 1500, rate: float = 0.003,
          batch: int = 32, seed: int = 0) -> BagModel:
    """Adam on the cross-entropy of the bags' labels."""
    rng = np.random.default_rng(seed)
    shapes = [(FEATURES, HIDDEN), (HIDDEN,), (HIDDEN, GATE), (HIDDEN, GATE), (GATE,), (HIDDEN,), (1,)]
    params = [(rng.normal(0, s[0] ** -0.5 if len(s) > 1 else 0.1, s)).astype(np.float32)
              for s in shapes]
    model, step = BagModel(params), 0
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    while step < steps:
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            pick = order[at:at + batch]
            counts = np.array([len(bags[i]) for i in pick])
            grads = _gradients(model, np.concatenate([bags[i] for i in pick]), counts, labels[pick])
            step += 1
            for p, g, m, s in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return model


def _gradients(model: BagModel, x: np.ndarray, counts: np.ndarray, labels: np.ndarray):
    _, _, v, u, a, c, _ = model.params
    starts, bag = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
    h = model.hidden(x)
    t, s, attention, z, p = model.forward(h, starts, bag)
    error = (p - labels) / len(labels)
    d_z = (error[:, None] * c)[bag]
    d_attention = (h * d_z).sum(axis=1)
    mean = np.add.reduceat(attention * d_attention, starts)[bag]
    d_e = attention * (d_attention - mean)
    d_g = d_e[:, None] * a
    d_t, d_s = d_g * s * (1 - t * t), d_g * t * s * (1 - s)
    d_h = (attention[:, None] * d_z + d_t @ v.T + d_s @ u.T) * (1 - h * h)
    return [x.T @ d_h, d_h.sum(axis=0), h.T @ d_t, h.T @ d_s, (t * s).T @ d_e, z.T @ error,
            np.array([error.sum()])]


def fit(labelled: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample: int = 3000) -> BagModel | None:
    """A model trained on all passages of at most ``sample`` labelled documents, chosen by a hash
    of their id. None without labels.
    ``labelled`` has the id and the label (0 or 1), ``docs`` the id and the text."""
    chosen = (labelled.where(F.col(label_col).isNotNull())
              .select(id_col, F.col(label_col).alias("_label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(sample))
    bags, labels = [], []
    for r in (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).orderBy(id_col)
              .select("_label", text_col).toLocalIterator()):
        rows = passages(r[1] or "")
        bags.append(np.concatenate([encode(rows[i:i + 256]) for i in range(0, len(rows), 256)]))
        labels.append(r[0])
    return train(bags, np.array(labels, np.float32)) if bags else None


def score_quality(docs: DataFrame, model: BagModel | None, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1, from all passages of each text. A null text
    counts as an empty one, which has one empty passage. Without a model it is 1."""

    def make():
        def compute(batch):
            scores = []
            for texts in text_chunks(batch.column(text_col), 500_000):
                if model is None:
                    scores += [1.0] * len(texts)
                    continue
                rows = [passages(t) for t in texts]
                counts = np.array([len(r) for r in rows])
                scores += model.score(counts, np.concatenate(rows)).tolist()
            return {score_col: pa.array(scores, pa.float64())}

        return compute

    return add_columns(docs, make, f"`{score_col}` double")
