"""Mart views follow appends in every session, and raw files lose their first line only."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from martlens.plans import loads, marts
from martlens.plans.insights import repeat_purchase_interval
from martlens.schemas import MARKETPLACE
from martlens.sources import catalog, delimited


JOBS = {
    "sales_monthly_analysis": marts.monthly_sales_job,
    "state_sales_ranking": marts.state_ranking_job,
    "seller_performance_analysis": marts.seller_performance_job,
    "delivery_performance": marts.delivery_performance_job,
    "product_category_analysis": marts.category_analysis_job,
}


def test_views_equal_their_jobs_in_every_session(spark, sf_mid):
    root, database = tempfile.mkdtemp(prefix="run-"), f"views_{uuid.uuid4().hex[:8]}"
    loads.register_tables(spark, database, root)
    loads.publish_marts(spark, database)
    reader = spark.newSession()
    assert {(r.row_count, r.counted) for r in loads.view_totals(reader, database).collect()} == {(0, 0)}
    for name in MARKETPLACE:
        catalog.append_by_position(spark.read.parquet(f"{sf_mid}/{name}.parquet"), f"`{database}`.`{name}`")
    for name, job in JOBS.items():
        view, expected = catalog.fresh_table(reader, f"`{database}`.`{name}`"), job(spark, sf_mid)
        assert [tuple(r) for r in view.collect()] == [tuple(r) for r in expected.collect()], name
        assert [f.simpleString() for f in view.schema] == [f.simpleString() for f in expected.schema]


def _named(spark, ddl, rows):
    return spark.createDataFrame(rows, ddl)


def test_category_view_tells_nearly_equal_means_apart(spark):
    """Scores of 7999 over 2000 and 8003 over 2001 reviews: both means round to 3.9995."""
    root, database = tempfile.mkdtemp(prefix="run-"), f"views_{uuid.uuid4().hex[:8]}"
    loads.register_tables(spark, database, root)
    loads.publish_marts(spark, database)
    add = lambda df, name: catalog.append_by_position(
        df.select([F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in MARKETPLACE[name]]), f"`{database}`.`{name}`")
    add(_named(spark, "product_id string, product_category_name string", [("a", "one"), ("b", "two")]), "products")
    orders = spark.range(4001).select(F.col("id").cast("string").alias("order_id"),
                                      F.when(F.col("id") < 2000, "a").otherwise("b").alias("product_id"),
                                      F.lit("delivered").alias("order_status"), F.lit(1).alias("price"),
                                      F.when(F.col("id").isin(0, 2000), 3).otherwise(4).alias("review_score"))
    for name in ("shop_orders", "order_items", "order_reviews"):
        add(orders, name)
    ranks = {r.category_name: r.satisfaction_rank
             for r in spark.table(f"`{database}`.`product_category_analysis`").collect()}
    assert ranks == {"two": 1, "one": 2}


def test_no_view_ranks_all_sellers_in_one_task(spark):
    """Only the ranges of sales, of which there is a bounded number, are summed in one window."""
    root, database = tempfile.mkdtemp(prefix="run-"), f"views_{uuid.uuid4().hex[:8]}"
    loads.register_tables(spark, database, root)
    loads.publish_marts(spark, database)
    plan = spark.table(f"`{database}`.`seller_performance_analysis`")._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if " Window [" in line]
    assert len(windows) == 2
    assert all("seller_id" not in line for line in windows)


def test_raw_files_lose_their_first_line(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-"))
    (folder / "a.csv").write_text('"id","note"\n1,"x"\n\n id,note\n"quoted, \\" text\n')
    (folder / "b.csv").write_text("other names\nid,note\n2,é\ttab \n")
    (folder / "c.csv").write_bytes(b"\nfirst line was empty\r\n   \r\t\n\x00nul\r\n\r\n1\r")
    (folder / "d.csv").write_text("")
    got = sorted(r.value for r in delimited.raw_lines(spark, str(folder)).collect())
    assert got == sorted(['1,"x"', " id,note", '"quoted, \\" text', "id,note", "2,é\ttab ", "first line was empty",
                          "   ", "\t", "\x00nul", "1"])


def test_raw_files_in_many_splits_lose_one_line_each(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-"))
    for n in range(3):
        (folder / f"{n}.csv").write_text("".join(f"{n},{k}\n" for k in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = delimited.raw_lines(spark, str(folder))
        assert lines.rdd.getNumPartitions() > 5
        assert sorted(r.value for r in lines.collect()) == sorted(f"{n},{k}" for n in range(3) for k in range(1, 5000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_repeat_purchase_interval(spark):
    orders = spark.createDataFrame(
        [("a", "c1", "2024-01-01 23:00:00"), ("b", "c2", "2024-01-03 01:00:00"), ("b", "c2", "2024-01-03 01:00:00"),
         ("c", "c1", "2024-01-10 00:00:00"), ("d", "c3", "2024-01-01 00:00:00"), ("e", "c4", "2024-02-01 00:00:00"),
         ("f", "c4", "2024-02-01 00:00:00")],
        "order_id string, customer_id string, t string").selectExpr(
            "order_id", "customer_id", "CAST(t AS timestamp_ntz) AS order_purchase_timestamp")
    customers = spark.createDataFrame(
        [("c1", "p", "SP"), ("c2", "p", "RJ"), ("c3", "q", "SP"), ("c4", "r", "SP")],
        "customer_id string, customer_unique_id string, customer_state string")
    got = [tuple(r) for r in repeat_purchase_interval(orders, customers).collect()]
    assert got == [("SP", 2, 2.25, 2.25)]  # medians 4.5 (2 and 7 days) and 0


def test_purchase_interval_holds_no_list_of_orders(spark):
    orders = spark.createDataFrame(
        [("a", "c1", "2024-01-01"), ("b", "c2", "2024-01-03"), ("c", "c3", "2024-01-03"), ("d", "c4", None)],
        "order_id string, customer_id string, t string").selectExpr(
            "order_id", "customer_id", "CAST(t AS timestamp_ntz) AS order_purchase_timestamp")
    customers = spark.createDataFrame(
        [("c1", "p", "AC"), ("c2", "p", "SP"), ("c3", "p", "RJ"), ("c4", "p", "AC")],
        "customer_id string, customer_unique_id string, customer_state string")
    report = repeat_purchase_interval(orders, customers)
    assert [(r.customer_state, r.repeat_customers) for r in report.collect()] == [("RJ", 1)]
    assert "collect_" not in report._jdf.queryExecution().toString()
