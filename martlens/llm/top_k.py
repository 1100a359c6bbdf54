"""Exact top-k inner products by reading sorted lists without random access.

Every component has a list of the vectors sorted by its value. Queries read all lists in
step, from both ends inwards, since a product is largest at one end or the other. What was
read of a vector, with the least and the most that its unread products can be, bounds its
score from both sides. Reading stops once no vector outside those seen can reach the k-th
best lower bound. Of the vectors seen, those whose upper bound reaches it have their scores
resolved.

Queries and vectors meet in blocks of bounded size, one task each, and a query's best of
all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.llm.vectors import matrix, usable

#: Each list is read in so many steps, with a look at the bounds after each.
STEPS = 8
#: Queries that read the lists together.
TOGETHER = 128


class SortedLists:
    """The vectors of a block as one sorted list per component.

    ``entries_read`` and ``scores_resolved`` count the work done so far.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0).T.copy()
        self.values = np.take_along_axis(vectors.T, self.order, 1)
        self.entries_read = self.scores_resolved = 0

    def candidates(self, queries: np.ndarray, k: int) -> np.ndarray:
        """For each vector and query (a column each), whether the vector can be among the
        ``k`` best."""
        n, width = self.vectors.shape
        ends = self.values[:, [0, -1], None] * queries.T[:, None]
        least, most = ends.min(1), ends.max(1)
        lower = np.repeat(least.sum(0)[None], n, 0)
        unread = np.ones((n, width), lower.dtype)
        half, top = -(-n // 2), max(n - k, 0)
        step = -(-half // STEPS)
        for at in range(0, half, step):
            to = min(at + step, half)
            for j in range(width):
                for part in (slice(at, to), slice(max(to, n - to), n - at)):
                    rows = self.order[j, part]
                    gain = self.values[j, part, None] * queries[:, j]
                    gain -= least[j]
                    gain += lower[rows]
                    lower[rows] = gain
                    unread[rows, j] = 0
                    self.entries_read += len(rows)
            ends = self.values[:, [to - 1, n - to], None] * queries.T[:, None]
            most = ends.max(1)
            kth = np.partition(lower.T.copy(), top)[:, top]
            if n > k and (most.sum(0) < kth).all():
                break
        return lower + unread @ (most - least) >= (kth if n > k else -np.inf)

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and score of every candidate."""
        query, row = np.nonzero(self.candidates(queries, k).T)
        self.scores_resolved += len(row)
        score = np.empty(len(row), np.int64)
        for at in range(0, len(row), 100_000):
            part = slice(at, at + 100_000)
            score[part] = np.einsum("ij,ij->i", self.vectors[row[part]], queries[query[part]])
        return query, row, score


def best_of_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                  queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, id, score`` of every query's k best vectors with another id than its own,
    ties to the smaller id."""
    most = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * vectors.shape[1]
    kind = np.float32 if most < 2 ** 22 else np.float64  # sums of whole numbers stay exact
    lists, found = SortedLists(vectors.astype(kind)), []
    own = np.unique(ids, return_counts=True)[1].max()  # a query's own rows may be among the best
    for at in range(0, len(queries), TOGETHER):
        who, row, score = lists.best(queries[at:at + TOGETHER].astype(kind), k + own)
        who += at
        other = ids[row] != query_ids[who]
        who, near, score = who[other], ids[row[other]], score[other]
        order = np.lexsort((near, -score, who))
        who = who[order]
        first = np.arange(len(who)) - np.searchsorted(who, who) < k
        found.append((query_ids[who[first]], near[order[first]], score[order[first]]))
    return tuple(np.concatenate(c) for c in zip(*found))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64,
          id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int = 8192,
          block_queries: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the k rows of ``vectors``
    with other ids and the highest inner product of components floor(scale * x).

    A query with fewer than k other vectors gets them all. Vectors that are null, empty or
    hold null or non-finite components take no part, and vectors only meet others of their
    own length.
    """

    def prepared(df, size):
        df = df.where(usable(vector_col)).select(F.col(id_col).cast("long").alias("id"), F.transform(
            vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
        blocks = max(1, -(-df.count() // size))
        return df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), blocks

    rows, n_rows = prepared(vectors, block_rows)
    asked, n_asked = prepared(queries, block_queries)

    def every(blocks):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    sides = (rows.select("id", "v", F.col("block").alias("a"), every(n_asked).alias("b"),
                         F.lit(False).alias("asks"))
             .union(asked.select("id", "v", every(n_rows).alias("a"), F.col("block").alias("b"),
                                 F.lit(True))))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, v = table.column("id").to_numpy(), matrix(table.column("v"))
        found = ([np.zeros(0, np.int64)] * 3 if asks.all() or not asks.any()
                 else best_of_block(ids[~asks], v[~asks], ids[asks], v[asks], k))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (sides.withColumn("length", F.size("v")).groupBy("a", "b", "length")
            .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
