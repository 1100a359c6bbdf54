"""Order lines with found and missing parents, stored by month."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from martlens.plans import order_lines as ol
from tests.conftest import assert_same_rows, duckdb_rows, spark_rows

TABLES = ["order_items", "shop_orders", "customers", "sellers", "products", "product_category_translation"]


def frames(spark):
    """Made-up tables in which each kind of parent is missing once."""
    items = [("o1", 1, "p1", "s1", 5), ("o1", 1, "p1", "s1", 5), ("o1", 2, "p2", "s9", 7), ("o2", 1, "p9", "s1", 1),
             ("o9", 1, "p3", "s9", 2), ("o3", 1, "p1", "s1", 3)]
    table = lambda rows, ddl: spark.createDataFrame(rows, ddl)
    return [
        table(items, "order_id string, order_item_id int, product_id string, seller_id string, n int")
        .select("*", F.col("n").cast("decimal(10,2)").alias("price"), F.lit(1).cast("decimal(10,2)").alias("freight_value")),
        table([("o1", "c1", "delivered", "2024-01-31 23:59:59"), ("o1", "c1", "delivered", "2024-01-31 23:59:59"),
               ("o2", "c9", "shipped", "2024-02-01 00:00:00"), ("o3", "c1", "created", None)],
              "order_id string, customer_id string, order_status string, t string")
        .withColumn("order_purchase_timestamp", F.col("t").cast("timestamp_ntz")),
        table([("c1", "u1", "SP")], "customer_id string, customer_unique_id string, customer_state string"),
        table([("s1", "RJ"), (None, "XX")], "seller_id string, seller_state string"),
        table([("p1", "casa"), ("p2", None), ("p3", "so_local")], "product_id string, product_category_name string"),
        table([("casa", "home")], "product_category_name string, product_category_name_english string")]


def test_every_line_stays_and_says_what_is_missing(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/lines"
    ol.write_order_lines(ol.order_lines(*frames(spark)), path)
    stored = ol.read_order_lines(spark, path)
    got = {(r.order_id, r.order_item_id): (r.purchase_month, r.order_status, r.customer_unique_id, r.seller_state,
                                           r.category_name, r.missing) for r in stored.collect()}
    assert got == {
        ("o1", 1): ("2024-01", "delivered", "u1", "RJ", "home", ""),
        ("o1", 2): ("2024-01", "delivered", "u1", None, None, "seller"),
        ("o2", 1): ("2024-02", "shipped", None, "RJ", None, "customer,product"),
        ("o3", 1): (None, "created", "u1", "RJ", "home", ""),
        ("o9", 1): (None, None, None, None, "so_local", "order,seller")}
    assert stored.count() == 5 and stored.schema.names == ol.ORDER_LINES.names


def test_reading_a_month_opens_only_its_files(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/lines"
    ol.write_order_lines(ol.order_lines(*frames(spark)), path)
    month = ol.read_order_lines(spark, path).where("purchase_month = '2024-01'")
    plan = month._jdf.queryExecution().executedPlan()
    assert month.count() == 2 and "PartitionFilters: [isnotnull(purchase_month" in plan.toString()
    opened = {r[0] for r in month.select(F.input_file_name()).distinct().collect()}
    assert opened and all("purchase_month=2024-01" in f for f in opened)


def test_lines_equal_the_reference_sql(spark, sf_mid):
    assert_same_rows(spark_rows(ol.order_line_facts_job(spark, sf_mid)),
                     duckdb_rows(ol.ORDER_LINE_FACTS_SQL, sf_mid, TABLES))
