"""One clean table of order lines, stored by purchase month, for reports that start from what
was sold: each line carries its order, customer, seller and category, and says which of these
could not be found."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.dates import month_key
from martlens.schemas import ORDER_LINES
from martlens.session import new_work_dir
from martlens.sources.tables import read_tables

#: Lines of one month in one file, at most.
ROWS_PER_FILE = 5_000_000


def _attach(rows: DataFrame, key: str, parent: DataFrame, name: str) -> DataFrame:
    """``rows`` with the columns of ``parent``, which holds one row per ``key``, and with ``name``
    in ``<name>_missing`` where no row has the key."""
    found = parent.withColumn("_found", F.lit(True))
    return (rows.join(found, key, "left")
            .withColumn(f"{name}_missing", F.when(F.col("_found").isNull(), name)).drop("_found"))


def order_lines(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per item row, exact repeats removed; none is dropped.

    ``missing`` lists the parents that were not found among order, customer, seller and product,
    joined by commas. Where the order is missing, so is all that hangs on it, and the customer is
    not listed. A product without a category counts as found. Repeated parent rows count once.

    Customers join the orders, not the lines, so the lines move once for the order and once for
    each of seller and product; small parents are broadcast by Spark's measured sizes.
    """
    one = lambda df, key, *columns: df.groupBy(key).agg(*(F.max(c).alias(c) for c in columns))
    people = one(customers, "customer_id", "customer_unique_id", "customer_state")
    bought = _attach(one(orders, "order_id", "customer_id", "order_status", "order_purchase_timestamp"),
                     "customer_id", people, "customer")
    english = one(translation, "product_category_name", "product_category_name_english")
    names = (one(products, "product_id", "product_category_name").join(english, "product_category_name", "left")
             .select("product_id", F.coalesce("product_category_name_english", "product_category_name")
                     .alias("category_name")))
    lines = _attach(items.distinct(), "order_id", bought, "order")
    lines = _attach(lines, "seller_id", one(sellers, "seller_id", "seller_state"), "seller")
    lines = _attach(lines, "product_id", names, "product")
    missing = F.concat_ws(",", "order_missing", F.when(F.col("order_missing").isNull(), F.col("customer_missing")),
                          "seller_missing", "product_missing")
    return (lines.withColumn("purchase_month", month_key("order_purchase_timestamp"))
            .withColumn("missing", missing).select(*ORDER_LINES.names))


def write_order_lines(lines: DataFrame, path: str) -> None:
    """Store the lines in one folder per purchase month, in files split by a hash of the order, so
    that a busy month is written by many tasks."""
    (lines.repartition("purchase_month", F.pmod(F.xxhash64("order_id"), F.lit(16)))
     .write.partitionBy("purchase_month").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path))


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """The stored lines. A filter on ``purchase_month`` opens only that month's files."""
    return spark.read.schema(ORDER_LINES).parquet(path).select(*ORDER_LINES.names)


def order_line_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "order_items", "shop_orders", "customers", "sellers", "products",
                    "product_category_translation")
    path = new_work_dir(spark, "order_lines")
    write_order_lines(order_lines(*t.values()), path)
    return read_order_lines(spark, path)


ORDER_LINE_FACTS_SQL = """
SELECT i.order_id, i.order_item_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
       o.order_status, c.customer_unique_id, c.customer_state, s.seller_state,
       coalesce(t.product_category_name_english, p.product_category_name) AS category_name,
       i.price, i.freight_value,
       concat_ws(',', CASE WHEN o.order_id IS NULL THEN 'order' WHEN c.customer_id IS NULL THEN 'customer' END,
                 CASE WHEN s.seller_id IS NULL THEN 'seller' END,
                 CASE WHEN p.product_id IS NULL THEN 'product' END) AS missing
FROM (SELECT DISTINCT * FROM order_items) i
LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o USING (order_id)
LEFT JOIN customers c USING (customer_id)
LEFT JOIN sellers s USING (seller_id)
LEFT JOIN products p USING (product_id)
LEFT JOIN product_category_translation t USING (product_category_name)
"""
