"""Operators: exact rounding, the distributed rank, tokens, clustered writes,
footer scans and reproducible draws."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from martlens.functions.exact import half_up_ratio
from martlens.operators.footers import footer_scan
from martlens.operators.layout import codec_options, write_sorted
from martlens.operators.ranking import global_rank
from martlens.plans import generate, storage


def test_half_up_ratio_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    rows = [(Decimal(rng.randint(-10**9, 10**9)) / 100, rng.randint(1, 50000)) for _ in range(400)]
    rows += [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("1.00"), 0), (None, 3)]
    df = spark.createDataFrame(rows, "a decimal(12,2), b long")
    got = df.select("a", "b", half_up_ratio("a", F.col("b").cast("decimal(20,0)"), 2).alias("r"))
    for r in got.collect():
        if r.a is None or r.b == 0:
            assert r.r is None
            continue
        q = (r.a / Decimal(r.b))
        expected = abs(r.a) / Decimal(r.b)
        expected = expected.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.r == (expected if q >= 0 else -expected), (r.a, r.b, r.r)


def test_half_up_ratio_avoids_double_rounding(spark):
    # 100049.99 / 20000 = 5.0024995: one rounding gives 5.00, two would give 5.01.
    df = spark.createDataFrame([(Decimal("100049.90"), 20000)], "a decimal(12,2), b long")
    r = df.select(half_up_ratio("a", F.col("b").cast("decimal(20,0)"), 2).alias("r")).collect()[0]
    assert r.r == Decimal("5.00")


def test_global_rank_equals_window_rank(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 1.5, 2.0, 2.0, 7.25]) for _ in range(300)]
    values += [float(rng.randint(0, 1000)) for _ in range(700)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    for desc, nulls_first in ((True, False), (True, True), (False, False)):
        order = F.col("v").desc() if desc else F.col("v").asc()
        order = {(True, False): F.col("v").desc_nulls_last(), (True, True): F.col("v").desc_nulls_first(),
                 (False, False): F.col("v").asc_nulls_last()}[(desc, nulls_first)]
        expected = {r.id: r.rk for r in df.select("id", F.rank().over(Window.orderBy(order))
                                                  .alias("rk")).collect()}
        got = {r.id: r.rk for r in global_rank(df, "v", "rk", descending=desc,
                                                nulls_first=nulls_first).collect()}
        assert got == expected


def test_write_sorted_keeps_rows_and_splits_by_key(spark):
    root = tempfile.mkdtemp(prefix="run-")
    rows = [(i % 37, f"r{i % 5}", i) for i in range(3000)] + [(1, "r1", 7)] * 3 + [(None, None, 1)]
    df = spark.createDataFrame(rows, "k int, s string, v long")
    path = write_sorted(df, f"{root}/t", ["k"], 4)
    back = spark.read.parquet(path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert 1 <= len(files) <= 4
    ranges = []
    for f in files:
        ks = pq.read_table(os.path.join(path, f)).column("k").to_pylist()
        present = [k for k in ks if k is not None]
        assert present == sorted(present)
        if present:
            ranges.append((min(present), max(present)))
    ranges.sort()
    for (a_lo, a_hi), (b_lo, b_hi) in zip(ranges, ranges[1:]):
        assert a_hi <= b_lo


def test_footer_scan_matches_pyarrow(spark):
    root = tempfile.mkdtemp(prefix="run-")
    df = spark.range(20000).select((F.col("id") % 97).alias("a"), F.col("id").cast("string").alias("b"))
    path = write_sorted(df, f"{root}/t", ["a"], 3,
                        codec_options("zstd", 3, ["a"], row_group_bytes=64 * 1024))
    scanned = footer_scan(spark, {"t": path}).collect()
    files = {r.file for r in scanned}
    assert len(files) == len(df.sparkSession.read.parquet(path).inputFiles())
    total = 0
    for f in files:
        meta = pq.ParquetFile(f.replace("file:", "")).metadata
        total += sum(meta.row_group(i).column(j).total_compressed_size
                     for i in range(meta.num_row_groups) for j in range(meta.num_columns))
        enc = {r.encodings for r in scanned if r.file == f and r.column == "a"}
        assert any("DELTA_BINARY_PACKED" in e for e in enc)
    sizes = storage.table_size(spark, {"t": path}).collect()[0]
    assert sizes.compressed == total
    assert storage.file_counts(spark, {"t": path}).collect()[0].rows == 20000


def test_generators_are_reproducible_and_shaped(spark):
    a = generate.generate_persons(spark, 200_000, seed=5)
    b = generate.generate_persons(spark, 200_000, seed=5).repartition(3)
    assert a.exceptAll(b).count() == 0
    stats = a.select(F.datediff("date_birth", F.lit(dt.date(1970, 1, 1))).alias("k"), "gender",
                     "region", "id").agg(
        F.avg("k"), F.stddev("k"), F.avg("gender"), F.min("region"), F.max("region"),
        F.min("k"), F.max("id")).collect()[0]
    assert abs(stats[0] - 10000) < 25 and abs(stats[1] - 1700) < 30
    assert abs(stats[2] - 1 / 3) < 0.01 and (stats[3], stats[4]) == ("20", "89")
    assert stats[5] >= 0 and stats[6] < 2 ** 32
    s = generate.generate_samples(spark, 300_000, seed=1)
    shares = {r.str_col: r["count"] / 300_000 for r in s.groupBy("str_col").count().collect()}
    for name, share in (("A", .1746), ("B", .1746), ("C", .1746), ("D", .1746), ("E", .1513),
                        ("F", .1502)):
        assert abs(shares[name] - share) < 0.005
    checks = s.select(
        F.count_if(~F.col("uuid_col").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")),
        F.countDistinct("uuid_col"), F.min("int_col"), F.max("int_col")).collect()[0]
    assert tuple(checks) == (0, 300_000, 1, 999)


def test_sample_batches_and_independent_draws(spark):
    shared = generate.generate_samples(spark, 1000, seed=2, start=0)
    rest = generate.generate_samples(spark, 1000, seed=2, start=1000)
    both = generate.generate_samples(spark, 2000, seed=2)
    assert both.exceptAll(shared.unionByName(rest)).count() == 0
    # One shared draw ties the bucket to the timestamp; separate draws do not.
    def tied(df):
        age = (F.unix_timestamp(F.lit("2025-12-31 00:00:00").cast("timestamp"))
               - F.unix_timestamp(F.col("dt_col").cast("timestamp")))
        return df.select(F.corr(age, F.ascii("str_col"))).collect()[0][0]
    assert tied(generate.generate_samples(spark, 20000, seed=3)) > 0.9
    assert abs(tied(generate.generate_samples(spark, 20000, seed=3, shared_draw=False))) < 0.1


def test_write_sorted_spreads_a_hot_key(spark):
    root = tempfile.mkdtemp(prefix="run-")
    rows = [(5, i) for i in range(3000)] + [(k, k) for k in range(100)]
    df = spark.createDataFrame(rows, "k int, v long")
    path = write_sorted(df, f"{root}/t", ["k"], 4)
    files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]
    holding = [f for f in files if 5 in pq.read_table(f).column("k").to_pylist()]
    assert len(holding) >= 2
    assert spark.read.parquet(path).exceptAll(df).count() == 0
    for f in files:
        ks = pq.read_table(f).column("k").to_pylist()
        assert ks == sorted(ks)
