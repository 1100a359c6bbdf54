"""Marketplace reports beyond the five marts, and the post-load checks.

All of them are single-pass aggregations or joins of pre-aggregated sides, so
each stays one or two shuffles whatever the data size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.dates import day_diff
from martlens.functions.exact import money, percent_of
from martlens.operators.checks import duplicate_report, reference_report, row_counts
from martlens.operators.ranking import total_over_all
from martlens.schemas import MARKETPLACE
from martlens.sources.tables import read_table, read_tables

# Each reference as child.column -> parent.column.
REFERENCES = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("products", "product_category_name", "product_category_translation", "product_category_name"),
]


def marketplace_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, *MARKETPLACE)


def load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled row count of each loaded table; the order table is labelled
    ``orders``, its name in the source system."""
    labelled = {("orders" if name == "shop_orders" else name): df for name, df in tables.items()}
    return row_counts(labelled)


def orphan_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per reference: child rows, null keys and rows pointing at nothing."""
    return reduce(DataFrame.unionByName, [
        reference_report(f"{c}.{cc}->{p}.{pc}", tables[c], cc, tables[p], pc)
        for c, cc, p, pc in REFERENCES])


def order_payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: item rows and gross value against payment rows and amount paid.

    Both sides are reduced to one row per order before a full outer join, so
    the join is one-to-one on ``order_id``."""
    i = (items.where(F.col("order_id").isNotNull())
         .groupBy("order_id")
         .agg(F.count(F.lit(1)).alias("item_rows"),
              F.sum(F.col("price") + F.col("freight_value")).alias("items_gross")))
    p = (payments.where(F.col("order_id").isNotNull())
         .groupBy("order_id")
         .agg(F.count(F.lit(1)).alias("payment_rows"),
              F.sum("payment_value").alias("paid_total")))
    zero = F.lit(0).cast("decimal(38,2)")
    gross = F.coalesce(money("items_gross"), zero)
    paid = F.coalesce(money("paid_total"), zero)
    return (i.join(p, "order_id", "full")
            .select("order_id",
                    F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"),
                    gross.alias("items_gross"),
                    F.coalesce("payment_rows", F.lit(0)).cast("bigint").alias("payment_rows"),
                    paid.alias("paid_total"),
                    money(paid - gross).alias("difference")))


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Payments by method: count, distinct orders, value, mean instalments and
    share of all value paid.  The per-type table is small and bounded."""
    types = (payments.groupBy("payment_type")
             .agg(F.count(F.lit(1)).alias("payments"),
                  F.countDistinct("order_id").alias("orders"),
                  F.sum("payment_value").alias("value"),
                  F.avg("payment_installments").alias("avg_installments")))
    return (types
            .select("payment_type",
                    F.col("payments").cast("bigint").alias("payments"),
                    F.col("orders").cast("bigint").alias("orders"),
                    money("value").alias("total_value"),
                    F.col("avg_installments").cast("double").alias("avg_installments"),
                    percent_of("value", total_over_all("value")).alias("value_share_percent"))
            .orderBy(F.col("total_value").desc_nulls_last(), F.col("payment_type").asc_nulls_last()))


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One point per zip prefix: rows behind it, distinct (lat, lng) points,
    and the mean of the distinct points, so exact repeats weigh once.

    Rows are first grouped by (prefix, lat, lng), which collapses the many
    exact repeats map-side; the second grouping sees one row per point."""
    zip_col = "geolocation_zip_code_prefix"
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = (geolocation.groupBy(zip_col, "geolocation_lat", "geolocation_lng")
              .agg(F.count(F.lit(1)).alias("_rows")))
    is_point = lat.isNotNull() & lng.isNotNull()
    return (points.groupBy(zip_col)
            .agg(F.sum("_rows").cast("bigint").alias("n_rows"),
                 F.count_if(is_point).cast("bigint").alias("n_points"),
                 F.avg(F.when(is_point, lat)).alias("mean_lat"),
                 F.avg(F.when(is_point, lng)).alias("mean_lng"))
            .withColumnRenamed(zip_col, "zip_code_prefix"))


def customer_locations(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every customer row with the centroid of its zip prefix (exact string
    match), null where the prefix has none."""
    c = zip_centroids(geolocation).where(F.col("zip_code_prefix").isNotNull())
    return (customers.join(c, customers["customer_zip_code_prefix"] == c["zip_code_prefix"], "left")
            .select("customer_id", "customer_unique_id",
                    F.col("customer_zip_code_prefix").alias("zip_code_prefix"), "customer_state",
                    F.col("mean_lat").alias("lat"), F.col("mean_lng").alias("lng")))


def orders_per_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many people placed one, two or more orders, a person being a
    ``customer_unique_id`` behind possibly several customer ids."""
    # Copies of an order or customer row cannot change a distinct count, so
    # both sides drop them (map-side) before the join.
    o = orders.where(F.col("order_id").isNotNull()).select("order_id", "customer_id").distinct()
    c = (customers.where(F.col("customer_unique_id").isNotNull())
         .select("customer_id", "customer_unique_id").distinct())
    pairs = o.join(c, "customer_id").select("customer_unique_id", "order_id").distinct()
    per_person = pairs.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n_orders"))
    return (per_person.groupBy("n_orders").agg(F.count(F.lit(1)).alias("persons"))
            .select(F.col("n_orders").cast("bigint"), F.col("persons").cast("bigint")))


def approx_state_unique_customers(orders: DataFrame, customers: DataFrame,
                                  rsd: float = 0.01) -> DataFrame:
    """Delivered orders per state (exact) and an estimate of distinct customers
    (HyperLogLog++ with relative standard deviation ``rsd``)."""
    # Both counts are distinct counts, so copies of order or customer rows
    # are dropped (map-side) before the join.
    rows = (orders.where(F.col("order_status") == "delivered")
            .select("order_id", "customer_id").distinct()
            .join(customers.select("customer_id", "customer_unique_id", "customer_state").distinct(),
                  "customer_id"))
    # Aggregated apart: one aggregation of an exact distinct count and a sketch
    # would build a sketch for every order.
    exact = rows.groupBy(F.col("customer_state").alias("state")).agg(
        F.countDistinct("order_id").alias("delivered_orders"))
    estimate = rows.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("approx_unique_customers"))
    return (exact.join(estimate, F.col("state").eqNullSafe(F.col("customer_state")))
            .select("state", F.col("delivered_orders").cast("bigint"),
                    F.col("approx_unique_customers").cast("double")))


def approx_delivery_days_quantiles(orders: DataFrame, customers: DataFrame,
                                   accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of delivery days per state, from mergeable
    quantile sketches (rank error about ``orders / accuracy``)."""
    purchase, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    rows = (orders.where((F.col("order_status") == "delivered") & purchase.isNotNull()
                         & delivered.isNotNull())
            .select("customer_id", day_diff(delivered, purchase).alias("days"))
            .join(customers.select("customer_id", "customer_state"), "customer_id"))
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (rows.groupBy(F.col("customer_state").alias("state"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q"))
            .select("state", "orders", F.col("_q")[0].cast("int").alias("median_days"),
                    F.col("_q")[1].cast("int").alias("p90_days")))


def preview(df: DataFrame, k: int = 5) -> DataFrame:
    """Any ``k`` rows of a table, unchanged: the eyeball check after a load."""
    return df.limit(k)


def preview_values(sources: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """The first rows of each source, as many as given with it, in its order, with one row per value:
    ``source``, ``row_no`` from 1, ``column_name`` and ``value`` as text, null staying null."""
    shown = []
    for name, (df, k) in sources.items():
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                          for c in df.columns))
        # A limited result is one partition in order, so its row ids count from 0.
        shown.append(df.limit(k).withColumn("_row", F.monotonically_increasing_id())
                     .select(F.lit(name).alias("source"), (F.col("_row") + 1).cast("int").alias("row_no"),
                             F.inline(cells)))
    return reduce(DataFrame.unionByName, shown)


# -- jobs over a data folder -------------------------------------------------

def load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_audit(marketplace_tables(spark, data_dir))


def commerce_duplicate_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_report(marketplace_tables(spark, data_dir))


def commerce_orphan_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_report(marketplace_tables(spark, data_dir))


def order_payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "order_items", "order_payments")
    return order_payment_reconciliation(t["order_items"], t["order_payments"])


def payment_type_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_type_summary(read_table(spark, data_dir, "order_payments"))


def geolocation_zip_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_centroids(read_table(spark, data_dir, "geolocation"))


def customer_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "customers", "geolocation")
    return customer_locations(t["customers"], t["geolocation"])


def orders_per_person_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "shop_orders", "customers")
    return orders_per_person(t["shop_orders"], t["customers"])


def approx_state_unique_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "shop_orders", "customers")
    return approx_state_unique_customers(t["shop_orders"], t["customers"])


def approx_delivery_days_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "shop_orders", "customers")
    return approx_delivery_days_quantiles(t["shop_orders"], t["customers"])


def table_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(read_table(spark, data_dir, "shop_orders"), 5)
