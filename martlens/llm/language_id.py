"""Language identification by a byte convolutional network.

A text is cut into windows of a fixed number of bytes. Filters of several widths slide
over each window, their largest responses go to a softmax over the languages, and the
windows' log-probabilities, weighted by their bytes, add up to the text's prediction.
The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.llm.frames import add_columns, text_chunks

WINDOW, WIDTHS, FILTERS, EMBEDDING = 256, (2, 3, 4), 16, 8


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray           # byte -> vector; byte 0 pads
    filters: list[np.ndarray]       # per width: (width * EMBEDDING, FILTERS)
    bias: np.ndarray                # (len(WIDTHS) * FILTERS,)
    out: np.ndarray                 # (len(WIDTHS) * FILTERS + 1, languages)


def windows_of(text: str, size: int = WINDOW) -> np.ndarray:
    """The UTF-8 bytes of ``text`` in rows of ``size``, the last one padded with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    rows = np.zeros((max(1, -(-len(data) // size)), size), np.uint8)
    rows.reshape(-1)[:len(data)] = data
    return rows


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(rows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 4,
          rate: float = 0.004, batch: int = 64, seed: int = 0) -> ByteNetwork:
    """Adam on the cross-entropy of windows ``rows`` with class ids ``labels``."""
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.3, (256, EMBEDDING)),
              *(rng.normal(0, (w * EMBEDDING) ** -0.5, (w * EMBEDDING, FILTERS)) for w in WIDTHS),
              np.zeros(len(WIDTHS) * FILTERS),
              rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages)))]
    params = [p.astype(np.float32) for p in params]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            pick = order[at:at + batch]
            grads = _gradients(params, rows[pick], labels[pick])
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(languages, params[0], params[1:-2], params[-2], params[-1])


def _gradients(params: list[np.ndarray], rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    embedding, *filters, bias, out = params
    n, vectors = len(rows), embedding[rows]
    pooled, best, spans = [], [], []
    for width, weight in zip(WIDTHS, filters):
        span = np.concatenate([vectors[:, i:WINDOW - width + 1 + i] for i in range(width)], axis=2)
        response = span @ weight
        best.append(response.argmax(axis=1))
        pooled.append(np.take_along_axis(response, best[-1][:, None], axis=1)[:, 0])
        spans.append(span)
    raw = np.concatenate(pooled, axis=1) + bias
    hidden = np.hstack([np.maximum(raw, 0), np.ones((n, 1), np.float32)])
    error = _softmax(hidden @ out)
    error[np.arange(n), labels] -= 1
    error /= n
    back = (error @ out[:-1].T) * (raw > 0)
    d_embedding, d_filters = np.zeros_like(embedding), []
    for k, (width, weight) in enumerate(zip(WIDTHS, filters)):
        part = back[:, k * FILTERS:(k + 1) * FILTERS]
        chosen = spans[k][np.arange(n)[:, None], best[k]]          # (n, FILTERS, width * EMBEDDING)
        d_filters.append(np.einsum("nf,nfe->ef", part, chosen))
        d_span = part[:, :, None] * weight.T[None]
        for i in range(width):
            np.add.at(d_embedding, rows[np.arange(n)[:, None], best[k] + i],
                      d_span[:, :, i * EMBEDDING:(i + 1) * EMBEDDING])
    return [d_embedding, *d_filters, back.sum(axis=0), hidden.T @ error]


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "lang", per_language: int = 800) -> ByteNetwork | None:
    """A network trained on all windows of at most ``per_language`` texts of each label, chosen by
    a hash of their id. None without labels."""
    rank = Window.partitionBy(label_col).orderBy(F.xxhash64(id_col), id_col)
    sample = (labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
              .select(id_col, label_col)
              .withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= per_language)
              .select(id_col))
    rows, labels = [], []
    for r in (labelled.join(F.broadcast(sample), id_col).orderBy(id_col)
              .select(label_col, text_col).toLocalIterator()):
        cut = windows_of(r[1])
        rows.append(cut)
        labels += [r[0]] * len(cut)
    if not rows:
        return None
    languages = sorted(set(labels))
    return train(np.concatenate(rows), np.searchsorted(languages, labels), languages)


class Scorer:
    """Applies a network through tables: the response of a filter to two neighbouring
    bytes is looked up, not multiplied."""

    def __init__(self, net: ByteNetwork):
        self.net, self.tables = net, []
        for width, weight in zip(WIDTHS, net.filters):
            single = [net.embedding @ weight[i * EMBEDDING:(i + 1) * EMBEDDING] for i in range(width)]
            self.tables.append([
                (i, (single[i][:, None] + single[i + 1][None]).reshape(-1, FILTERS)
                 if i + 1 < width else single[i]) for i in range(0, width, 2)])

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        pairs = rows[:, :-1].astype(np.int32) * 256 + rows[:, 1:]
        pooled = []
        for width, parts in zip(WIDTHS, self.tables):
            span, total = WINDOW - width + 1, None
            for at, table in parts:
                index = (pairs if len(table) > 256 else rows)[:, at:at + span]
                part = table.take(index, axis=0)
                total = part if total is None else np.add(total, part, out=total)
            pooled.append(total.max(axis=1))
        hidden = np.maximum(np.concatenate(pooled, axis=1) + self.net.bias, 0)
        return np.log(_softmax(hidden @ self.net.out[:-1] + self.net.out[-1]) + 1e-12)


def predict_language(docs: DataFrame, net: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1). All windows of a text count. A text
    that is null or has no letter, or any text without a network, gives ``und`` and 0."""

    def make():
        scorer = Scorer(net) if net else None

        def compute(batch):
            names, scores = [], []
            for texts in text_chunks(batch.column(text_col), 500_000):
                cuts = [windows_of(t) if scorer and any(map(str.isalpha, t)) else None for t in texts]
                rows = [c for c in cuts if c is not None]
                if rows:
                    rows = np.concatenate(rows)
                    logs = np.concatenate([scorer.log_probabilities(rows[i:i + 64])
                                           for i in range(0, len(rows), 64)])
                    logs *= (rows != 0).mean(axis=1, keepdims=True)
                at = 0
                for cut in cuts:
                    if cut is None:
                        names.append("und")
                        scores.append(0.0)
                        continue
                    share = _softmax(logs[at:at + len(cut)].mean(axis=0, keepdims=True))[0]
                    at += len(cut)
                    names.append(net.languages[int(share.argmax())])
                    scores.append(float(share.max()))
            return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}

        return compute

    return add_columns(docs, make, "lang_pred string, score double")
