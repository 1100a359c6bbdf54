"""The five marts as Spark SQL, for permanent catalog views.

A view is stored as text, so every session that reads it sees the tables as they are then. Each
gives the rows of the job of the same mart in ``marts``, with the default thresholds.
"""

from __future__ import annotations

from martlens.operators.ranking import RANGES_PER_UNIT


def ratio(num: str, den: str, places: int = 2) -> str:
    """``num / den``, both exact, rounded half away from zero once; null where ``den`` is 0."""
    return (f"CAST(IF({num} < 0, -1, 1) * ((2 * {10 ** places} * abs({num}) + {den}) DIV nullif(2 * {den}, 0)) "
            f"/ CAST({10 ** places} AS DECIMAL(10,0)) AS DECIMAL(38,{places}))")


MONTHLY_SALES = f"""
WITH months AS (
  SELECT date_format(o.order_purchase_timestamp, 'yyyy-MM') AS year_month, count(*) AS item_rows,
         sum(i.price + i.freight_value) AS revenue, sum(i.freight_value) AS freight
  FROM shop_orders o JOIN order_items i USING (order_id)
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
  GROUP BY ALL HAVING item_rows > 10
), summed AS (
  SELECT *, sum(revenue) OVER () AS total, sum(revenue) OVER (ORDER BY year_month) AS so_far FROM months
)
SELECT year_month, item_rows AS total_orders, CAST(revenue AS DECIMAL(38,2)) AS total_revenue,
       {ratio("revenue", "item_rows")} AS avg_order_value, CAST(freight AS DECIMAL(38,2)) AS total_freight,
       {ratio("100 * revenue", "total")} AS revenue_percentage,
       CAST(so_far AS DECIMAL(38,2)) AS cumulative_revenue
FROM summed ORDER BY year_month
"""

STATE_RANKING = f"""
WITH states AS (
  SELECT c.customer_state AS state, count(DISTINCT o.order_id) AS total_orders,
         count(DISTINCT c.customer_unique_id) AS unique_customers,
         sum(i.price + i.freight_value) AS revenue, count(i.price + i.freight_value) AS paid_rows
  FROM shop_orders o JOIN customers c USING (customer_id) JOIN order_items i USING (order_id)
  WHERE o.order_status = 'delivered'
  GROUP BY ALL HAVING total_orders > 50
), summed AS (SELECT *, sum(revenue) OVER () AS total FROM states)
SELECT state, total_orders, unique_customers, CAST(revenue AS DECIMAL(38,2)) AS total_revenue,
       {ratio("revenue", "paid_rows")} AS avg_order_value,
       rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank,
       rank() OVER (ORDER BY unique_customers DESC) AS customer_rank,
       {ratio("100 * revenue", "total")} AS revenue_share_percent
FROM summed ORDER BY total_revenue DESC NULLS LAST, state NULLS LAST
"""

# Sellers are ranked as by ranking.global_rank: sales fall into ranges by magnitude, and a seller's
# rank adds the sellers of higher ranges to those ahead within its own. No task sorts them all.
SELLER_PERFORMANCE = f"""
WITH kept AS (
  SELECT s.seller_id, s.seller_city, s.seller_state, count(DISTINCT i.order_id) AS orders_handled,
         count(i.order_item_id) AS items, sum(i.price) AS sales, count(i.price) AS priced,
         sum(i.freight_value) AS freight
  FROM order_items i JOIN sellers s USING (seller_id) JOIN shop_orders o USING (order_id)
  WHERE o.order_status IN ('delivered', 'shipped')
  GROUP BY ALL HAVING orders_handled > 5
), amounts AS (
  SELECT sales, count(*) AS n,
         coalesce(sign(sales) * floor(log1p(abs(CAST(sales AS DOUBLE))) * {RANGES_PER_UNIT}),
                  CAST('-Infinity' AS DOUBLE)) AS magnitude
  FROM kept GROUP BY sales
), ranges AS (
  SELECT magnitude, coalesce(sum(sum(n)) OVER (ORDER BY magnitude DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS higher
  FROM amounts GROUP BY magnitude
), ranks AS (
  SELECT sales, CAST(1 + higher + coalesce(sum(n) OVER (PARTITION BY magnitude ORDER BY sales DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INT) AS sales_rank
  FROM amounts JOIN ranges USING (magnitude)
)
SELECT seller_id, seller_city, seller_state, orders_handled, items AS total_items_sold,
       CAST(k.sales AS DECIMAL(38,2)) AS total_sales_value, {ratio("k.sales", "priced")} AS avg_item_price,
       CAST(freight AS DECIMAL(38,2)) AS total_freight_earned, sales_rank,
       {ratio("100 * k.sales", "(SELECT sum(sales) FROM kept)")} AS market_share_percent
FROM kept k JOIN ranks r ON k.sales <=> r.sales
ORDER BY total_sales_value DESC NULLS LAST, seller_id, seller_city, seller_state
"""

DELIVERY_PERFORMANCE = f"""
WITH months AS (
  SELECT date_format(o.order_purchase_timestamp, 'yyyy-MM') AS purchase_month, c.customer_state, count(*) AS n,
         sum(date_diff(o.order_delivered_customer_date, o.order_purchase_timestamp)) AS days,
         sum(date_diff(o.order_estimated_delivery_date, o.order_delivered_customer_date)) AS gap,
         count_if(o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late
  FROM shop_orders o JOIN customers c USING (customer_id)
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
    AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
  GROUP BY ALL HAVING n > 10
)
SELECT purchase_month, customer_state, CAST({ratio("days", "n", 1)} AS DOUBLE) AS avg_delivery_days,
       CAST({ratio("gap", "n", 1)} AS DOUBLE) AS avg_delivery_delay_days, late AS delayed_orders_count,
       n AS total_orders, {ratio("100 * late", "n")} AS delay_percentage,
       CASE WHEN gap > 0 THEN 'Delayed' WHEN gap = 0 THEN 'On Time' ELSE 'Early' END AS delivery_status
FROM months ORDER BY purchase_month, delay_percentage DESC, customer_state NULLS LAST
"""

CATEGORY_ANALYSIS = f"""
WITH categories AS (
  SELECT coalesce(t.product_category_name_english, p.product_category_name) AS category_name, count(*) AS n,
         sum(i.price) AS revenue, count(i.price) AS priced, sum(r.review_score) AS scores,
         count(r.review_score) AS scored, count(r.review_id) AS reviewed, count_if(r.review_score = 1) AS low
  FROM order_items i
  JOIN shop_orders o ON i.order_id = o.order_id
  JOIN products p ON i.product_id = p.product_id
  LEFT JOIN product_category_translation t ON p.product_category_name = t.product_category_name
  LEFT JOIN order_reviews r ON i.order_id = r.order_id
  WHERE o.order_status = 'delivered' AND p.product_category_name IS NOT NULL
  GROUP BY ALL HAVING n > 10
)
SELECT category_name, n AS total_orders, CAST(revenue AS DECIMAL(38,2)) AS category_revenue,
       {ratio("revenue", "priced")} AS avg_item_price, CAST({ratio("scores", "scored")} AS DOUBLE) AS avg_review_score,
       coalesce({ratio("100 * low", "reviewed")}, 0) AS low_score_percentage,
       rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank,
       rank() OVER (ORDER BY CAST(scores AS DOUBLE) / nullif(scored, 0) DESC NULLS LAST) AS satisfaction_rank
FROM categories ORDER BY category_revenue DESC NULLS LAST, category_name
"""

MART_VIEWS = {
    "sales_monthly_analysis": MONTHLY_SALES,
    "state_sales_ranking": STATE_RANKING,
    "seller_performance_analysis": SELLER_PERFORMANCE,
    "delivery_performance": DELIVERY_PERFORMANCE,
    "product_category_analysis": CATEGORY_ANALYSIS,
}
