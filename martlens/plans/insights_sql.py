"""Reference SQL for the further marketplace reports (DuckDB dialect)."""

from martlens.plans.marts_sql import cents, half_up

REVIEW_RESPONSE_TIMES_SQL = f"""
WITH r AS (
  SELECT review_score,
         epoch(review_answer_timestamp) - epoch(review_creation_date) AS s
  FROM order_reviews
), g AS (
  SELECT review_score, count(*) AS reviews, count(s) AS answered,
         avg(s / 3600.0) AS avg_answer_hours,
         CAST(count_if(s IS NOT NULL AND s <= 86400) AS HUGEINT) AS fast
  FROM r GROUP BY review_score
)
SELECT review_score, CAST(reviews AS BIGINT) AS reviews, CAST(answered AS BIGINT) AS answered,
       CAST(avg_answer_hours AS DOUBLE) AS avg_answer_hours,
       {half_up('10000 * fast', 'answered', 2)} AS answered_within_day_percent
FROM g ORDER BY review_score NULLS LAST
"""

SELLER_STATE_FLOWS_SQL = f"""
WITH g AS (
  SELECT s.seller_state, c.customer_state, count(*) AS n, sum(i.price + i.freight_value) AS gross
  FROM order_items i
  JOIN shop_orders o ON i.order_id = o.order_id
  JOIN customers c ON o.customer_id = c.customer_id
  JOIN sellers s ON i.seller_id = s.seller_id
  WHERE o.order_status = 'delivered'
  GROUP BY s.seller_state, c.customer_state
), t AS (SELECT *, {cents('gross')} AS gc, sum({cents('gross')}) OVER () AS tc FROM g)
SELECT seller_state, customer_state, CAST(n AS BIGINT) AS item_rows,
       CAST(gross AS DECIMAL(38,2)) AS gross_value,
       {half_up('10000 * gc', 'tc', 2)} AS gross_share_percent
FROM t
"""

FREIGHT_SHARE_BY_CATEGORY_SQL = f"""
WITH g AS (
  SELECT coalesce(t.product_category_name_english, p.product_category_name) AS category_name,
         count(*) AS n, sum(i.price) AS value, sum(i.freight_value) AS freight
  FROM products p
  LEFT JOIN product_category_translation t ON p.product_category_name = t.product_category_name
  JOIN order_items i ON p.product_id = i.product_id
  JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND p.product_category_name IS NOT NULL
  GROUP BY 1
)
SELECT category_name, CAST(n AS BIGINT) AS item_rows, CAST(value AS DECIMAL(38,2)) AS item_value,
       CAST(freight AS DECIMAL(38,2)) AS freight_value,
       {half_up('10000 * ' + cents('freight'), cents('value'), 2)} AS freight_share_percent
FROM g ORDER BY freight_share_percent DESC NULLS LAST, category_name
"""

MONTHLY_NEW_CUSTOMERS_SQL = """
WITH pm AS (
  SELECT DISTINCT c.customer_unique_id AS person,
         strftime(o.order_purchase_timestamp, '%Y-%m') AS month
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
), f AS (SELECT person, min(month) AS first_month FROM pm GROUP BY person)
SELECT month, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count_if(month = first_month) AS BIGINT) AS new_buyers,
       CAST(count(*) - count_if(month = first_month) AS BIGINT) AS returning_buyers
FROM pm JOIN f USING (person)
GROUP BY month ORDER BY month
"""

INSTALLMENT_MIX_BY_STATE_SQL = f"""
WITH g AS (
  SELECT c.customer_state, p.payment_installments, count(*) AS n, sum(p.payment_value) AS value
  FROM order_payments p
  JOIN shop_orders o ON p.order_id = o.order_id
  JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered'
  GROUP BY c.customer_state, p.payment_installments
), t AS (
  SELECT *, {cents('value')} AS vc,
         sum({cents('value')}) OVER (PARTITION BY customer_state) AS tc
  FROM g
)
SELECT customer_state, payment_installments, CAST(n AS BIGINT) AS payments,
       CAST(value AS DECIMAL(38,2)) AS total_value,
       {half_up('10000 * vc', 'tc', 2)} AS state_value_share_percent
FROM t ORDER BY customer_state NULLS LAST, payment_installments NULLS LAST
"""

CATEGORIES_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT i.order_id, coalesce(t.product_category_name_english, p.product_category_name) AS category
  FROM order_items i JOIN products p USING (product_id)
  LEFT JOIN product_category_translation t USING (product_category_name)
  WHERE p.product_category_name IS NOT NULL
), single AS (SELECT category, count(*) AS n FROM held GROUP BY category)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.category < b.category
JOIN single x ON x.category = a.category JOIN single y ON y.category = b.category
GROUP BY ALL
"""
