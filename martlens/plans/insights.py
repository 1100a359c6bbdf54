"""Further marketplace reports: review answer times, shipping lanes between
states, freight weight per category, and new versus returning buyers.

They follow the mart conventions: exact decimal money rounded once half-up,
repeated rows counted as stored, and skewed seller/product keys reduced per
key before their dimension joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.functions.dates import month_key
from martlens.functions.exact import money, percent_of
from martlens.sources.tables import read_tables

DELIVERED = "delivered"
DAY_SECONDS = 86_400


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per review score: review rows, mean hours from a review's creation to its
    answer, and the share answered within a day (exact, half-up).  Rows with
    either time missing count as reviews but not in the timing figures."""
    # Zone-less difference: unaffected by the session time zone and its
    # daylight-saving shifts.
    seconds = F.timestamp_diff("SECOND", F.col("review_creation_date"),
                               F.col("review_answer_timestamp"))
    timed = F.col("s").isNotNull()
    return (reviews.select("review_score", seconds.alias("s"))
            .groupBy("review_score")
            .agg(F.count(F.lit(1)).cast("bigint").alias("reviews"),
                 F.count("s").cast("bigint").alias("answered"),
                 F.avg(F.col("s") / 3600.0).alias("avg_answer_hours"),
                 F.count_if(timed & (F.col("s") <= DAY_SECONDS)).alias("_fast"))
            .select("review_score", "reviews", "answered",
                    F.col("avg_answer_hours").cast("double"),
                    percent_of(F.col("_fast").cast("decimal(38,0)"), "answered")
                    .alias("answered_within_day_percent"))
            .orderBy(F.col("review_score").asc_nulls_last()))


def seller_state_flows(items: DataFrame, orders: DataFrame, customers: DataFrame,
                       sellers: DataFrame) -> DataFrame:
    """Delivered item rows and gross value per (seller state, customer state)
    lane, with each lane's share of all gross value.  Items are reduced per
    (seller, customer state) before the seller join, so a hot seller joins as
    a few rows."""
    o = orders.where(F.col("order_status") == DELIVERED).select("order_id", "customer_id")
    c = customers.select("customer_id", "customer_state")
    gross = F.col("price") + F.col("freight_value")
    per_seller = (items.select("order_id", "seller_id", gross.alias("gross"))
                  .join(o, "order_id").join(c, "customer_id")
                  .groupBy("seller_id", "customer_state")
                  .agg(F.count(F.lit(1)).alias("rows"), F.sum("gross").alias("gross")))
    lanes = (sellers.select("seller_id", "seller_state").join(per_seller, "seller_id")
             .groupBy("seller_state", "customer_state")
             .agg(F.sum("rows").cast("bigint").alias("item_rows"), F.sum("gross").alias("gross")))
    total = lanes.select(F.sum("gross")).scalar()
    return lanes.select("seller_state", "customer_state", "item_rows",
                        money("gross").alias("gross_value"),
                        percent_of("gross", total).alias("gross_share_percent"))


def freight_share_by_category(products: DataFrame, translation: DataFrame, items: DataFrame,
                              orders: DataFrame) -> DataFrame:
    """Per product category over delivered items: item rows, item value,
    freight, and freight as a percentage of item value."""
    o = (orders.where(F.col("order_status") == DELIVERED)
         .groupBy("order_id").agg(F.count(F.lit(1)).alias("copies")))
    copies = F.col("copies")
    per_product = (items.select("order_id", "product_id", "price", "freight_value").join(o, "order_id")
                   .groupBy("product_id")
                   .agg(F.sum(copies).alias("rows"),
                        F.sum(F.col("price") * copies).alias("value"),
                        F.sum(F.col("freight_value") * copies).alias("freight")))
    names = (products.where(F.col("product_category_name").isNotNull())
             .select("product_id", "product_category_name")
             .join(translation.select("product_category_name", "product_category_name_english"),
                   "product_category_name", "left")
             .select("product_id", F.coalesce("product_category_name_english",
                                               "product_category_name").alias("category_name")))
    groups = (names.join(per_product, "product_id").groupBy("category_name")
              .agg(F.sum("rows").cast("bigint").alias("item_rows"),
                   F.sum("value").alias("value"), F.sum("freight").alias("freight")))
    return (groups.select("category_name", "item_rows", money("value").alias("item_value"),
                          money("freight").alias("freight_value"),
                          percent_of("freight", "value").alias("freight_share_percent"))
            .orderBy(F.col("freight_share_percent").desc_nulls_last(), "category_name"))


def monthly_new_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase month: people who ordered (by unique customer id, any
    status), how many ordered for the first time, and how many had ordered in
    an earlier month."""
    person_months = (orders.where(F.col("order_purchase_timestamp").isNotNull())
                     .select("customer_id", month_key("order_purchase_timestamp").alias("month"))
                     .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
                     .where(F.col("customer_unique_id").isNotNull())
                     .select("customer_unique_id", "month").distinct())
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    return (person_months.withColumn("first_month", first)
            .groupBy("month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("buyers"),
                 F.count_if(F.col("month") == F.col("first_month")).cast("bigint")
                 .alias("new_buyers"))
            .withColumn("returning_buyers", F.col("buyers") - F.col("new_buyers"))
            .orderBy("month"))


def installment_mix_by_state(payments: DataFrame, orders: DataFrame, customers: DataFrame
                             ) -> DataFrame:
    """Per customer state and instalment count, over payments of delivered
    orders: payment rows, value paid, and that value's share of the state's
    value.  Payments are reduced per (order, instalments) and then per
    (customer, instalments) before the customer join; repeated order and
    customer rows multiply, as in the raw join.  The share window runs over
    one state's instalment counts, a small bounded set."""
    o = (orders.where(F.col("order_status") == DELIVERED)
         .groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("copies")))
    per_order = (payments.groupBy("order_id", "payment_installments")
                 .agg(F.count(F.lit(1)).alias("rows"), F.sum("payment_value").alias("value")))
    copies = F.col("copies")
    per_customer = (per_order.join(o, "order_id")
                    .groupBy("customer_id", "payment_installments")
                    .agg(F.sum(F.col("rows") * copies).alias("rows"),
                         F.sum(F.col("value") * copies).alias("value")))
    groups = (per_customer.join(customers.select("customer_id", "customer_state"), "customer_id")
              .groupBy("customer_state", "payment_installments")
              .agg(F.sum("rows").cast("bigint").alias("payments"), F.sum("value").alias("value")))
    state_total = F.sum("value").over(Window.partitionBy("customer_state"))
    return (groups.select("customer_state", "payment_installments", "payments",
                          money("value").alias("total_value"),
                          percent_of("value", state_total).alias("state_value_share_percent"))
            .orderBy(F.col("customer_state").asc_nulls_last(),
                     F.col("payment_installments").asc_nulls_last()))


def installment_mix_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "order_payments", "shop_orders", "customers")
    return installment_mix_by_state(t["order_payments"], t["shop_orders"], t["customers"])


def categories_bought_together(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Pairs of product categories that share an order, with the orders that hold both and each, and
    ``lift``: how much more often they meet than if orders held them independently.

    Orders are reduced to their set of categories, and equal sets to one row with a count, before
    sets are split into pairs. So the pairs depend on the number of different baskets, not of orders.
    """
    named = (products.where(F.col("product_category_name").isNotNull())
             .join(translation, "product_category_name", "left")
             .select("product_id", F.coalesce("product_category_name_english", "product_category_name")
                     .alias("category")))
    baskets = (items.select("order_id", "product_id").distinct().join(named, "product_id")
               .groupBy("order_id").agg(F.sort_array(F.collect_set("category")).alias("basket"))
               .groupBy("basket").agg(F.count("*").alias("n")))
    single = baskets.select(F.explode("basket").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("n"))
    pair = lambda c, i: F.transform(F.slice("basket", i + 2, F.size("basket")), lambda d: F.struct(c.alias("a"), d.alias("b")))
    pairs = (baskets.where(F.size("basket") > 1)
             .select(F.explode(F.flatten(F.transform("basket", pair))).alias("p"), "n")
             .groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
             .agg(F.sum("n").alias("orders_together")))
    orders = baskets.select(F.sum("n")).scalar()
    of = lambda side: single.select(F.col("category").alias(f"category_{side}"), F.col("n").alias(f"orders_{side}"))
    return (pairs.join(of("a"), "category_a").join(of("b"), "category_b")
            .select("category_a", "category_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * orders / (F.col("orders_a") * F.col("orders_b")))
                    .alias("lift")))


def review_response_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_response_times(read_tables(spark, data_dir, "order_reviews")["order_reviews"])


def seller_state_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "order_items", "shop_orders", "customers", "sellers")
    return seller_state_flows(t["order_items"], t["shop_orders"], t["customers"], t["sellers"])


def freight_share_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "products", "product_category_translation", "order_items",
                    "shop_orders")
    return freight_share_by_category(t["products"], t["product_category_translation"],
                                     t["order_items"], t["shop_orders"])


def monthly_new_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "shop_orders", "customers")
    return monthly_new_customers(t["shop_orders"], t["customers"])


def repeat_purchase_interval(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: people with two or more orders, and the median and mean over
    them of each person's median days between consecutive orders.  Copies of an order row
    count once.  A person belongs to the state of their latest order, the first in
    alphabetical order if several share that time."""
    person = Window.partitionBy("customer_unique_id").orderBy("time", "order_id")
    # One state for each of a person's times, so that no aggregate holds all of them.
    state = F.min("customer_state").over(Window.partitionBy("customer_unique_id", "time"))
    placed = (orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("time"))
              .distinct()
              .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
              .withColumn("days", F.date_diff("time", F.lag("time").over(person)))
              .withColumn("customer_state", state))
    people = (placed.groupBy("customer_unique_id")
              .agg(F.count(F.lit(1)).alias("n"), F.median("days").alias("days"),
                   F.max_by("customer_state", "time").alias("customer_state")).where("n > 1"))
    return people.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("repeat_customers"), F.median("days").alias("median_interval_days"),
        F.avg("days").alias("mean_interval_days"))


def repeat_purchase_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "shop_orders", "customers")
    return repeat_purchase_interval(t["shop_orders"], t["customers"])


def categories_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "order_items", "products", "product_category_translation")
    return categories_bought_together(*t.values())
