"""Reference SQL for the five marts, in the DuckDB dialect, over tables
registered under their own names.  Tests run it next to the Spark jobs.

Money is summed as exact decimals; every rounded figure is formed from
integer cents (or tenths) with ``half_up`` so that no binary double enters.
"""

from __future__ import annotations


def half_up(num: str, den: str, places: int) -> str:
    """SQL for round-half-away-from-zero of ``num / den`` where both are exact
    integers counted in units of ``10**-places``; null when ``den`` is 0."""
    unit = {0: "1", 1: "0.1", 2: "0.01"}[places]
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(CAST(sign({num}) * sign({den}) * "
            f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))) AS DECIMAL(38,0)) * {unit} "
            f"AS DECIMAL(38,{places})) END")


def cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


MONTHLY_SALES_SQL = f"""
WITH g AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month,
         count(*) AS n,
         sum(i.price + i.freight_value) AS revenue,
         sum(i.freight_value) AS freight
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
  GROUP BY 1
  HAVING count(*) > 10
), c AS (
  SELECT *, {cents('revenue')} AS rc, sum({cents('revenue')}) OVER () AS tc,
         sum(revenue) OVER (ORDER BY year_month) AS cum
  FROM g
)
SELECT year_month,
       CAST(n AS BIGINT) AS total_orders,
       CAST(revenue AS DECIMAL(38,2)) AS total_revenue,
       {half_up('rc', 'n', 2)} AS avg_order_value,
       CAST(freight AS DECIMAL(38,2)) AS total_freight,
       {half_up('10000 * rc', 'tc', 2)} AS revenue_percentage,
       CAST(cum AS DECIMAL(38,2)) AS cumulative_revenue
FROM c
ORDER BY year_month
"""

STATE_RANKING_SQL = f"""
WITH j AS (
  SELECT c.customer_state AS state, o.order_id, c.customer_unique_id,
         i.price + i.freight_value AS gross
  FROM shop_orders o
  JOIN customers c ON o.customer_id = c.customer_id
  JOIN order_items i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered'
), g AS (
  SELECT state, count(DISTINCT order_id) AS total_orders,
         count(DISTINCT customer_unique_id) AS uc, sum(gross) AS revenue, count(gross) AS gn
  FROM j GROUP BY state
  HAVING count(DISTINCT order_id) > 50
), c AS (
  SELECT *, {cents('revenue')} AS rc, sum({cents('revenue')}) OVER () AS tc FROM g
)
SELECT state,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(uc AS BIGINT) AS unique_customers,
       CAST(revenue AS DECIMAL(38,2)) AS total_revenue,
       {half_up('rc', 'gn', 2)} AS avg_order_value,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY uc DESC NULLS LAST) AS INTEGER) AS customer_rank,
       {half_up('10000 * rc', 'tc', 2)} AS revenue_share_percent
FROM c
ORDER BY total_revenue DESC NULLS LAST, state
"""

SELLER_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT s.seller_id, s.seller_city, s.seller_state,
         count(DISTINCT i.order_id) AS orders_handled,
         count(i.order_item_id) AS items,
         sum(i.price) AS sales, count(i.price) AS priced,
         sum(i.freight_value) AS freight
  FROM sellers s
  JOIN order_items i ON s.seller_id = i.seller_id
  JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.order_status IN ('delivered', 'shipped')
  GROUP BY s.seller_id, s.seller_city, s.seller_state
  HAVING count(DISTINCT i.order_id) > 5
), c AS (
  SELECT *, {cents('sales')} AS sc, sum({cents('sales')}) OVER () AS tc FROM g
)
SELECT seller_id, seller_city, seller_state,
       CAST(orders_handled AS BIGINT) AS orders_handled,
       CAST(items AS BIGINT) AS total_items_sold,
       CAST(sales AS DECIMAL(38,2)) AS total_sales_value,
       {half_up('sc', 'priced', 2)} AS avg_item_price,
       CAST(freight AS DECIMAL(38,2)) AS total_freight_earned,
       CAST(rank() OVER (ORDER BY sales DESC NULLS LAST) AS INTEGER) AS sales_rank,
       {half_up('10000 * sc', 'tc', 2)} AS market_share_percent
FROM c
ORDER BY total_sales_value DESC NULLS LAST, seller_id
"""


def _delivery_sql(delay: str) -> str:
    return f"""
WITH j AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, c.customer_state,
         date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                   CAST(o.order_delivered_customer_date AS DATE)) AS days,
         {delay} AS delay,
         o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
    AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL
), g AS (
  SELECT purchase_month, customer_state, count(*) AS n,
         CAST(sum(days) AS HUGEINT) AS days, CAST(sum(delay) AS HUGEINT) AS delay,
         CAST(count_if(late) AS HUGEINT) AS late
  FROM j GROUP BY purchase_month, customer_state
  HAVING count(*) > 10
)
SELECT purchase_month, customer_state,
       CAST({half_up('10 * days', 'n', 1)} AS DOUBLE) AS avg_delivery_days,
       CAST({half_up('10 * delay', 'n', 1)} AS DOUBLE) AS avg_delivery_delay_days,
       CAST(late AS BIGINT) AS delayed_orders_count,
       CAST(n AS BIGINT) AS total_orders,
       {half_up('10000 * late', 'n', 2)} AS delay_percentage,
       CASE WHEN delay > 0 THEN 'Delayed' WHEN delay = 0 THEN 'On Time' ELSE 'Early' END
         AS delivery_status
FROM g
ORDER BY purchase_month, delay_percentage DESC, customer_state
"""


DELIVERY_PERFORMANCE_SQL = _delivery_sql(
    "date_diff('day', CAST(o.order_delivered_customer_date AS DATE), "
    "CAST(o.order_estimated_delivery_date AS DATE))")

DELIVERY_PERFORMANCE_FIXED_SIGN_SQL = _delivery_sql(
    "date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), "
    "CAST(o.order_delivered_customer_date AS DATE))")


def _category_sql(nulls: str) -> str:
    return f"""
WITH j AS (
  SELECT coalesce(t.product_category_name_english, p.product_category_name) AS category_name,
         i.price, r.review_id, r.review_score
  FROM products p
  LEFT JOIN product_category_translation t ON p.product_category_name = t.product_category_name
  JOIN order_items i ON p.product_id = i.product_id
  LEFT JOIN order_reviews r ON i.order_id = r.order_id
  JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND p.product_category_name IS NOT NULL
), g AS (
  SELECT category_name, count(*) AS n, sum(price) AS revenue, count(price) AS priced,
         CAST(sum(review_score) AS HUGEINT) AS score_sum, count(review_score) AS scored,
         count(review_id) AS reviewed, CAST(count_if(review_score = 1) AS HUGEINT) AS low
  FROM j GROUP BY category_name
  HAVING count(*) > 10
)
SELECT category_name,
       CAST(n AS BIGINT) AS total_orders,
       CAST(revenue AS DECIMAL(38,2)) AS category_revenue,
       {half_up(cents('revenue'), 'priced', 2)} AS avg_item_price,
       CAST({half_up('100 * score_sum', 'scored', 2)} AS DOUBLE) AS avg_review_score,
       coalesce({half_up('10000 * low', 'reviewed', 2)}, CAST(0 AS DECIMAL(38,2)))
         AS low_score_percentage,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY score_sum / scored DESC NULLS {nulls}) AS INTEGER)
         AS satisfaction_rank
FROM g
ORDER BY category_revenue DESC NULLS LAST, category_name
"""


CATEGORY_ANALYSIS_SQL = _category_sql("LAST")
CATEGORY_ANALYSIS_NULLS_FIRST_SQL = _category_sql("FIRST")
