"""The five reporting marts over the marketplace tables.

Conventions shared by all five:

- Joins match keys exactly and keep repeated rows as they stand; nothing is
  deduplicated, so a row loaded twice counts twice in sums and means, while
  distinct counts ignore it.
- Every ``min_*`` threshold is strict (``>``) and applies before shares and
  ranks, which therefore cover only the kept groups.
- Money stays decimal end to end and is rounded once, half-up, at the end
  (``martlens.functions.exact``).
- ``total_orders`` in ``monthly_sales`` and ``category_analysis`` counts joined
  item rows, not orders, and ``avg_order_value`` is a mean per item row; those
  are the definitions the marts have always published.

Scale notes: item rows (and review rows) are first reduced per order with a
map-side partial aggregation, so the order joins match one row per order on
each side and an order with very many items costs no more than any other.
Seller and product keys are skewed (one seller holds about a tenth of the
items), so those marts also reduce per seller or product before joining the
seller/product dimension, leaving one row per key to join.  Repeated order
rows are carried as a ``copies`` multiplier, which keeps every sum equal to
that of the raw join.  Group tables for months, states and categories are
small and bounded and use ordinary windows; the seller table grows with the
data and is ranked with ``global_rank``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.dates import day_diff, month_key
from martlens.functions.exact import half_up_ratio, money, percent_of
from martlens.operators.ranking import global_rank, rank_desc, running_total, total_over_all
from martlens.sources.tables import read_tables

DELIVERED = "delivered"


def _gross() -> Column:
    return F.col("price") + F.col("freight_value")


def monthly_sales(orders: DataFrame, items: DataFrame, min_rows: int = 10) -> DataFrame:
    """Monthly revenue, freight, share of total and running revenue.

    Delivered orders with a purchase time, joined to their item rows, grouped by
    purchase month; months with more than ``min_rows`` joined rows are kept.
    Revenue is ``price + freight_value`` (a row with either null adds nothing).
    """
    o = (orders
         .where((F.col("order_status") == DELIVERED) & F.col("order_purchase_timestamp").isNotNull())
         .select("order_id", month_key("order_purchase_timestamp").alias("year_month")))
    per_order = (items.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.sum(_gross()).alias("gross"),
                      F.sum("freight_value").alias("freight")))
    months = (o.join(per_order, "order_id")
              .groupBy("year_month")
              .agg(F.sum("rows").alias("total_orders"),
                   F.sum("gross").alias("revenue"),
                   F.sum("freight").alias("freight"))
              .where(F.col("total_orders") > min_rows))
    return (months
            .select(
                "year_month",
                F.col("total_orders").cast("bigint").alias("total_orders"),
                money("revenue").alias("total_revenue"),
                half_up_ratio("revenue", "total_orders").alias("avg_order_value"),
                money("freight").alias("total_freight"),
                percent_of("revenue", total_over_all("revenue")).alias("revenue_percentage"),
                money(running_total("revenue", "year_month")).alias("cumulative_revenue"))
            .orderBy("year_month"))


def state_ranking(orders: DataFrame, customers: DataFrame, items: DataFrame,
                  min_orders: int = 50) -> DataFrame:
    """Customer states ranked by delivered revenue and by distinct customers.

    States (as stored; null is a group) with more than ``min_orders`` distinct
    delivered orders are kept.  ``avg_order_value`` is the mean gross per
    joined item row.
    """
    o = orders.where(F.col("order_status") == DELIVERED).select("order_id", "customer_id")
    c = customers.select("customer_id", "customer_unique_id", F.col("customer_state").alias("state"))
    per_order = (items.groupBy("order_id")
                 .agg(F.sum(_gross()).alias("gross"), F.count(_gross()).alias("gross_rows")))
    states = (o.join(c, "customer_id").join(per_order, "order_id")
              .groupBy("state")
              .agg(F.countDistinct("order_id").alias("total_orders"),
                   F.countDistinct("customer_unique_id").alias("unique_customers"),
                   F.sum("gross").alias("revenue"),
                   F.sum("gross_rows").alias("gross_rows"))
              .where(F.col("total_orders") > min_orders))
    return (states
            .select(
                "state",
                F.col("total_orders").cast("bigint").alias("total_orders"),
                F.col("unique_customers").cast("bigint").alias("unique_customers"),
                money("revenue").alias("total_revenue"),
                half_up_ratio("revenue", "gross_rows").alias("avg_order_value"),
                rank_desc("revenue").alias("revenue_rank"),
                rank_desc("unique_customers").alias("customer_rank"),
                percent_of("revenue", total_over_all("revenue")).alias("revenue_share_percent"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("state").asc_nulls_last()))


def seller_performance(sellers: DataFrame, items: DataFrame, orders: DataFrame,
                       min_orders: int = 5, statuses: tuple[str, ...] = ("delivered", "shipped")) -> DataFrame:
    """Per-seller orders, items, sales, freight, sales rank and market share.

    Item rows of delivered or shipped orders, grouped by seller id, city and
    state; sellers with more than ``min_orders`` distinct orders are kept.
    Sales are the sum of ``price`` without freight.

    Items join one row per order and are then counted per (order, seller), which
    needs no further shuffle, so the distinct order count becomes a plain count
    and a hot seller is combined map-side; the per-seller result then joins the
    seller rows, where a seller row stored twice doubles the sums, exactly as
    joining the raw rows would.
    """
    # One row per order, carrying how many stored rows it has (copies of an
    # order multiply its items, as a join of the raw rows would).
    o = (orders.where(F.col("order_status").isin(*statuses))
         .groupBy("order_id").agg(F.count(F.lit(1)).alias("copies")))
    m = F.col("copies")
    per_pair = (items.join(o, "order_id").groupBy("order_id", "seller_id")
                .agg(F.sum(F.when(F.col("order_item_id").isNotNull(), m).otherwise(0)).alias("items"),
                     F.sum(F.col("price") * m).alias("sales"),
                     F.sum(F.when(F.col("price").isNotNull(), m).otherwise(0)).alias("priced"),
                     F.sum(F.col("freight_value") * m).alias("freight")))
    per_seller = (per_pair.groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"),
                       F.sum("sales").alias("sales"), F.sum("priced").alias("priced"),
                       F.sum("freight").alias("freight")))
    groups = (sellers.select("seller_id", "seller_city", "seller_state")
              .join(per_seller, "seller_id")
              .groupBy("seller_id", "seller_city", "seller_state")
              .agg(F.max("orders").alias("orders_handled"),
                   F.sum("items").alias("total_items_sold"),
                   F.sum("sales").alias("sales"),
                   F.sum("priced").alias("priced"),
                   F.sum("freight").alias("freight"))
              .where(F.col("orders_handled") > min_orders))
    all_sales = groups.select(F.sum("sales")).scalar()
    ranked = global_rank(groups, "sales", "sales_rank")
    return (ranked
            .select(
                "seller_id", "seller_city", "seller_state",
                F.col("orders_handled").cast("bigint").alias("orders_handled"),
                F.col("total_items_sold").cast("bigint").alias("total_items_sold"),
                money("sales").alias("total_sales_value"),
                half_up_ratio("sales", "priced").alias("avg_item_price"),
                money("freight").alias("total_freight_earned"),
                "sales_rank",
                percent_of("sales", all_sales).alias("market_share_percent"))
            .orderBy(F.col("total_sales_value").desc_nulls_last(), "seller_id",
                     "seller_city", "seller_state"))


def delivery_performance(orders: DataFrame, customers: DataFrame, min_orders: int = 10,
                         fix_delay_sign: bool = False) -> DataFrame:
    """Delivery time, estimate gap and lateness by purchase month and state.

    Delivered orders with purchase, delivery and estimate times, joined to
    their customers.  Day differences are calendar-date differences.  With the
    published sign convention (``fix_delay_sign=False``) the delay is
    ``estimate - delivery``, so an early delivery is positive and labelled
    ``Delayed``; ``fix_delay_sign=True`` uses ``delivery - estimate``.  The label
    reads the unrounded mean; the late count compares full timestamps.
    """
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    purchase = F.col("order_purchase_timestamp")
    o = orders.where((F.col("order_status") == DELIVERED) & purchase.isNotNull()
                     & delivered.isNotNull() & estimate.isNotNull())
    delay = day_diff(delivered, estimate) if fix_delay_sign else day_diff(estimate, delivered)
    rows = o.select("customer_id", month_key(purchase).alias("purchase_month"),
                    day_diff(delivered, purchase).alias("days"), delay.alias("delay"),
                    (delivered > estimate).alias("late"))
    groups = (rows.join(customers.select("customer_id", "customer_state"), "customer_id")
              .groupBy("purchase_month", "customer_state")
              .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("days").alias("days"),
                   F.sum("delay").alias("delay"), F.count_if("late").alias("late"))
              .where(F.col("total_orders") > min_orders))
    n = F.col("total_orders")
    return (groups
            .select(
                "purchase_month", "customer_state",
                half_up_ratio(F.col("days").cast("decimal(38,0)"), n, 1).cast("double")
                .alias("avg_delivery_days"),
                half_up_ratio(F.col("delay").cast("decimal(38,0)"), n, 1).cast("double")
                .alias("avg_delivery_delay_days"),
                F.col("late").cast("bigint").alias("delayed_orders_count"),
                n.cast("bigint").alias("total_orders"),
                percent_of(F.col("late").cast("decimal(38,0)"), n).alias("delay_percentage"),
                F.when(F.col("delay") > 0, "Delayed").when(F.col("delay") == 0, "On Time")
                .otherwise("Early").alias("delivery_status"))
            .orderBy("purchase_month", F.col("delay_percentage").desc_nulls_last(),
                     F.col("customer_state").asc_nulls_last()))


def category_analysis(products: DataFrame, translation: DataFrame, items: DataFrame,
                      reviews: DataFrame, orders: DataFrame, min_rows: int = 10,
                      nulls_first: bool = False) -> DataFrame:
    """Product categories with delivered revenue, review scores and low-score share.

    Item rows of delivered orders, each repeated once per review of its order
    (an order with two reviews doubles its items; one without keeps them with
    no score), grouped by the English category name, falling back to the
    stored local name.  Products without a category are left out.  Categories
    with more than ``min_rows`` joined rows are kept.  ``satisfaction_rank``
    puts categories without any score last, or first with ``nulls_first``.

    Orders and reviews are reduced to one row per order before they join the
    items; the review fan-out is applied as a multiplier instead of as joined
    rows.  The result is reduced per ``product_id`` before the (skewed) product join, so
    a hot product is combined map-side.
    """
    o = (orders.where(F.col("order_status") == DELIVERED)
         .groupBy("order_id").agg(F.count(F.lit(1)).alias("copies")))
    per_review_order = (reviews.groupBy("order_id")
                        .agg(F.count(F.lit(1)).alias("review_rows"),
                             F.sum("review_score").alias("score_sum"),
                             F.count("review_score").alias("scored"),
                             F.count("review_id").alias("reviewed"),
                             F.count_if(F.col("review_score") == 1).alias("low")))
    # Every item row pairs with each review row of its order (or with one
    # empty row when there is none) and with each stored copy of the order.
    copies = F.col("copies")
    fan = F.coalesce(F.col("review_rows"), F.lit(1)) * copies

    def per_review(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)) * copies

    per_product = (items.select("order_id", "product_id", "price").join(o, "order_id")
                   .join(per_review_order, "order_id", "left")
                   .groupBy("product_id")
                   .agg(F.sum(fan).alias("rows"),
                        F.sum(F.col("price") * fan).alias("revenue"),
                        F.sum(F.when(F.col("price").isNotNull(), fan).otherwise(0)).alias("priced"),
                        F.sum(per_review("score_sum")).alias("score_sum"),
                        F.sum(per_review("scored")).alias("scored"),
                        F.sum(per_review("reviewed")).alias("reviewed"),
                        F.sum(per_review("low")).alias("low")))
    names = (products.where(F.col("product_category_name").isNotNull())
             .select("product_id", "product_category_name")
             .join(translation.select("product_category_name", "product_category_name_english"),
                   "product_category_name", "left")
             .select("product_id",
                     F.coalesce("product_category_name_english", "product_category_name")
                     .alias("category_name")))
    groups = (names.join(per_product, "product_id")
              .groupBy("category_name")
              .agg(*[F.sum(c).alias(c) for c in
                     ("rows", "revenue", "priced", "score_sum", "scored", "reviewed", "low")])
              .where(F.col("rows") > min_rows)
              .withColumn("mean_score",
                          F.when(F.col("scored") > 0,
                                 F.col("score_sum").cast("double") / F.col("scored"))))
    # The rank orders means as doubles: equal means give equal doubles, and
    # distinct means of integer scores differ far beyond double precision
    # unless a category holds on the order of 10^7 scored rows.
    return (groups
            .select(
                "category_name",
                F.col("rows").cast("bigint").alias("total_orders"),
                money("revenue").alias("category_revenue"),
                half_up_ratio("revenue", "priced").alias("avg_item_price"),
                half_up_ratio(F.col("score_sum").cast("decimal(38,0)"), "scored").cast("double")
                .alias("avg_review_score"),
                F.coalesce(percent_of(F.col("low").cast("decimal(38,0)"), "reviewed"),
                           F.lit(0).cast("decimal(38,2)")).alias("low_score_percentage"),
                rank_desc("revenue").alias("revenue_rank"),
                rank_desc("mean_score", nulls_first=nulls_first).alias("satisfaction_rank"))
            .orderBy(F.col("category_revenue").desc_nulls_last(), F.col("category_name")))


# -- jobs over a data folder -------------------------------------------------

def monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "shop_orders", "order_items")
    return monthly_sales(t["shop_orders"], t["order_items"])


def state_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "shop_orders", "customers", "order_items")
    return state_ranking(t["shop_orders"], t["customers"], t["order_items"])


def seller_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "sellers", "order_items", "shop_orders")
    return seller_performance(t["sellers"], t["order_items"], t["shop_orders"])


def delivery_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "shop_orders", "customers")
    return delivery_performance(t["shop_orders"], t["customers"])


def delivery_performance_fixed_sign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "shop_orders", "customers")
    return delivery_performance(t["shop_orders"], t["customers"], fix_delay_sign=True)


def _category_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, "products", "product_category_translation",
                       "order_items", "order_reviews", "shop_orders")


def category_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _category_tables(spark, data_dir)
    return category_analysis(t["products"], t["product_category_translation"], t["order_items"],
                             t["order_reviews"], t["shop_orders"])


def category_analysis_nulls_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _category_tables(spark, data_dir)
    return category_analysis(t["products"], t["product_category_translation"], t["order_items"],
                             t["order_reviews"], t["shop_orders"], nulls_first=True)
