"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Unit vectors are projected on random directions and each projection is sorted. A vector
collides with those in a window around its own place. Close vectors collide in most
projections and others in few, so only pairs with enough collisions are verified by their
cosine. The count needed follows from the share of pairs at the threshold that may be
missed.

Equal vectors are handled once. The others meet in tiles of bounded size within their
label, and a tile returns one row per vector, not its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.frames import connected_components
from martlens.llm.vectors import matrix, usable
from martlens.session import checkpointed

PROJECTIONS = 32


def needed_collisions(cosine: float, window: float, missed: float) -> int:
    """The largest count that all but a share ``missed`` of pairs at ``cosine`` reach."""
    p = math.erf(window / math.sqrt(2 - 2 * cosine) / math.sqrt(2))
    below = 0.0
    for count in range(PROJECTIONS + 1):
        below += math.comb(PROJECTIONS, count) * p ** count * (1 - p) ** (PROJECTIONS - count)
        if below > missed:
            return count
    return PROJECTIONS


def links_in_tile(vectors: np.ndarray, copies: np.ndarray, side: np.ndarray, cosine: float,
                  missed: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the summed ``copies`` of the vectors linked with it and the smallest
    position it is connected to. With two sides, only pairs across them are compared."""
    n, unit = len(vectors), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    window = 1.6 * math.sqrt(2 - 2 * cosine)
    needed = needed_collisions(cosine, window, missed)
    directions = np.random.default_rng(0).normal(size=(vectors.shape[1], PROJECTIONS))
    projected = unit @ directions
    rank, low, width = (np.empty((PROJECTIONS, n), np.uint32) for _ in range(3))
    for j, values in enumerate(projected.T):
        order = np.argsort(values, kind="stable")
        rank[j, order] = np.arange(n)
        low[j] = np.searchsorted(values[order], values - window)
        width[j] = np.searchsorted(values[order], values + window, side="right") - low[j]
    links, root = np.zeros(n, np.int64), np.arange(n)
    across = side.min() != side.max()
    ask, answer = (np.flatnonzero(side == s) for s in (side.min(), side.max()))
    for at in range(0, len(ask), 128):
        block = ask[at:at + 128]
        count = np.zeros((len(block), len(answer)), np.uint8)
        for j in range(PROJECTIONS):  # below zero wraps around to a large number
            count += rank[j, answer] - low[j, block][:, None] < width[j, block][:, None]
        a, b = np.nonzero(count >= needed)
        a, b = block[a], answer[b]
        if not across:
            a, b = a[a < b], b[a < b]
        near = np.concatenate([np.zeros(0, bool), *(
            np.einsum("ij,ij->i", unit[a[i:i + 100_000]], unit[b[i:i + 100_000]]) >= cosine
            for i in range(0, len(a), 100_000))])
        a, b = a[near], b[near]
        links += np.bincount(a, copies[b], n).astype(np.int64) + np.bincount(b, copies[a], n).astype(np.int64)
        while len(a) and (root[a] != root[b]).any():
            least = np.minimum(root[a], root[b])
            for end in (root[a], root[b]):
                np.minimum.at(root, end, least)
            root = root[root]
    while (root[root] != root).any():
        root = root[root]
    return links, root


def near_vectors(df: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label",
                 tile_rows: int = 4096) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``df``.

    Rows link when their labels are equal and not null and their cosine is at least
    ``cosine``. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable over links, and the row with that id is kept. A vector that is
    null, empty, zero or holds null or non-finite components, or has no label, links with
    nothing.
    """
    rows = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v"),
                     F.col(label_col).alias("label"))
    fit = (F.col("label").isNotNull() & usable("v")
           & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False)))
    keyed = rows.where(fit).withColumn("length", F.size("v"))
    groups = checkpointed(keyed.groupBy("label", "length", "v").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    tiles = groups.groupBy("label", "length").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("first"), F.col("tiles")).cast("int")
    placed = (groups.join(tiles, ["label", "length"]).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other")))

    def compare(table: pa.Table) -> pa.Table:
        first, copies = (table.column(c).to_numpy() for c in ("first", "copies"))
        order = np.argsort(first)
        first, copies = first[order], copies[order]
        side = table.column("own").to_numpy()[order]
        links, root = links_in_tile(matrix(table.column("v"))[order], copies, side, cosine)
        if table.column("a")[0] != table.column("b")[0] and side.min() == side.max():
            links[:], root = 0, np.arange(len(first))  # the other side of the tile is empty
        return pa.table({"first": first, "links": links, "low": first[root]})

    met = checkpointed(placed.groupBy("label", "length", "a", "b").applyInArrow(
        compare, "first bigint, links bigint, low bigint").where("links > 0"))
    components = connected_components(met.select(F.col("first").alias("a"), F.col("low").alias("b")))
    linked = (met.groupBy("first").agg(F.sum("links").alias("links"))
              .join(components.withColumnRenamed("node", "first"), "first", "left"))
    known = (groups.join(linked, "first", "left")
             .select("label", "length", "v", F.coalesce("component", "first").alias("component_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    inside = keyed.join(known, ["label", "length", "v"]).select("vec_id", "n_links", "component_id")
    outside = rows.where(~fit).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return inside.union(outside).withColumn("kept", F.col("vec_id") == F.col("component_id"))
