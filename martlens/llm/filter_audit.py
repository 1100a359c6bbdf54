"""Filter interaction audit: what each filter removes under every order of the filters.

A row fails some set of filters. Under an order, the first failed filter removes it. The
orders that begin with the same filters are neighbours in lexicographic order, so each set of
failures removes its rows at a given step in a few intervals of order numbers (Lehmer ranks).
The rows are reduced to counts per set first; the counts are added where such an interval
starts, subtracted where it ends, and summed along the ranks.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.session import checkpointed

WHITE_SPACE = r"[ \t-\r]+"


def removal_intervals(n: int) -> list[tuple[int, int, int, int]]:
    """``(failures, step, first, end)``: rows that fail the filters in the bit set ``failures``
    go at ``step`` under the orders of ``n`` filters with ranks ``first`` to ``end`` - 1."""
    found = []
    for step in range(1, n + 1):
        length = factorial(n - step)
        for rank, prefix in enumerate(permutations(range(n), step)):
            earlier = sum(1 << f for f in prefix[:-1])
            found += [(failures, step, rank * length, (rank + 1) * length)
                      for failures in range(1 << n)
                      if failures >> prefix[-1] & 1 and not failures & earlier]
    return found


def audit_filters(rows: DataFrame, failures: dict[str, Column], part: Column,
                  losses: dict[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step.

    ``failures`` maps each filter's one-letter name to the condition under which a row fails
    it, ``losses`` the name of a further count to the rows that it counts. A null condition is
    false. Columns: ``part``, ``filter_order``, ``step``, ``kept`` (rows left after the step),
    ``removed`` (by this step), ``redundant`` (fail this step's filter, but went earlier),
    ``unique_fails`` (fail only this filter), the removed rows of each of ``losses``, and
    ``shapley`` (rows that this filter removes, summed over all orders).
    """
    spark, names, n = rows.sparkSession, list(failures), len(failures)
    ranks = factorial(n)
    sums = ["removed", *losses]

    failed = sum((F.when(c, 1 << bit).otherwise(0) for bit, c in enumerate(failures.values())), F.lit(0))
    sets = checkpointed(rows.select(part.alias("part"), failed.alias("failures"),
                                    *(F.when(c, 1).otherwise(0).alias(k) for k, c in losses.items()))
                        .groupBy("part", "failures")
                        .agg(F.count("*").alias("removed"), *(F.sum(k).alias(k) for k in losses)))

    intervals = spark.createDataFrame(removal_intervals(n), "failures int, step int, first int, end int")
    hit = sets.join(F.broadcast(intervals), "failures")
    changes = (hit.select("part", "step", F.col("first").alias("rank"), *sums)
               .union(hit.select("part", "step", "end", *(-F.col(s) for s in sums))))
    parts = sets.select("part").distinct()
    steps = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    grid = steps.select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(ranks - 1))).alias("rank"),
                        *(F.lit(0).alias(s) for s in sums))
    along = Window.partitionBy("part", "step").orderBy("rank")
    removed = (changes.where(F.col("rank") < ranks).union(grid)
               .groupBy("part", "step", "rank").agg(*(F.sum(s).alias(s) for s in sums))
               .select("part", "step", "rank", *(F.sum(s).over(along).alias(s) for s in sums)))

    single = F.explode(F.array(*(F.struct(F.lit(name).alias("filter"), F.lit(1 << bit).alias("bit"))
                                 for bit, name in enumerate(names)))).alias("f")
    count_if = lambda condition: F.sum(F.when(condition, F.col("removed")).otherwise(0))
    totals = (sets.select("part", "failures", "removed", single)
              .groupBy("part", F.col("f.filter").alias("filter"))
              .agg(F.sum("removed").alias("rows"),
                   count_if(F.col("failures").bitwiseAND(F.col("f.bit")) != 0).alias("fails"),
                   count_if(F.col("failures") == F.col("f.bit")).alias("unique_fails")))

    orders = spark.createDataFrame(
        [(rank, "".join(order), step, name) for rank, order in enumerate(permutations(names))
         for step, name in enumerate(order, 1)], "rank int, filter_order string, step int, filter string")
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return (removed.join(F.broadcast(orders), ["rank", "step"]).join(totals, ["part", "filter"])
            .select("part", "filter_order", "step",
                    (F.col("rows") - F.sum("removed").over(so_far)).alias("kept"), "removed",
                    (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", *losses,
                    F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")))


def audit_text_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       part_col: str = "lang") -> DataFrame:
    """``audit_filters`` of five text filters, per value of ``part_col`` (null: empty).

    A: fewer than 100 words. B: under 80% of the words differ. C: over 10% of the characters
    are capitals A-Z. D: holds one of ``#$%&*|``. E: equals the text of a smaller id anywhere in
    ``docs``. A null text counts as empty. ``good_lost`` and ``toxic_lost`` count removed
    documents with ``quality`` or ``toxic`` 1 in ``labels``; one such row of an id is enough.
    Rows that repeat an id count each, and are not each other's earlier copy.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    n_words, capitals = F.size("words"), F.regexp_count("text", F.lit("[A-Z]"))
    traits = checkpointed(
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                    text.alias("text"), words.alias("words"))
        .select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                (n_words < 100).alias("short"),
                (100 * F.size(F.array_distinct("words")) < 80 * n_words).alias("repetitive"),
                (100 * capitals > 10 * F.length("text")).alias("loud"),
                F.col("text").rlike("[#$%&*|]").alias("marked")))
    first = traits.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(
        traits.join(first, ["digest", "id"], "left").join(marks, "id", "left"),
        {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("loud"), "D": F.col("marked"),
         "E": F.col("first").isNull()},
        F.col("part"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
