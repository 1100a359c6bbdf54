"""Reference SQL for the marketplace reports and checks (DuckDB dialect)."""

from martlens.plans.marts_sql import cents, half_up

_NINE = ["geolocation", "customers", "sellers", "products", "product_category_translation",
         "shop_orders", "order_items", "order_payments", "order_reviews"]

LOAD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{'orders' if t == 'shop_orders' else t}' AS table_name, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in _NINE)

COMMERCE_DUPLICATE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS BIGINT) AS repeated_rows" for t in _NINE)

_REFS = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("products", "product_category_name", "product_category_translation", "product_category_name"),
]

COMMERCE_ORPHAN_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}->{p}.{pc}' AS reference, CAST(count(*) AS BIGINT) AS child_rows, "
    f"CAST(count_if(x.{cc} IS NULL) AS BIGINT) AS null_keys, "
    f"CAST(count_if(x.{cc} IS NOT NULL AND x.{cc} NOT IN "
    f"(SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS BIGINT) AS orphan_rows "
    f"FROM {c} x" for c, cc, p, pc in _REFS)

ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH i AS (
  SELECT order_id, count(*) AS item_rows, sum(price + freight_value) AS gross
  FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
), p AS (
  SELECT order_id, count(*) AS payment_rows, sum(payment_value) AS paid
  FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT coalesce(i.order_id, p.order_id) AS order_id,
       CAST(coalesce(i.item_rows, 0) AS BIGINT) AS item_rows,
       CAST(coalesce(i.gross, 0) AS DECIMAL(38,2)) AS items_gross,
       CAST(coalesce(p.payment_rows, 0) AS BIGINT) AS payment_rows,
       CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid_total,
       CAST(coalesce(p.paid, 0) - coalesce(i.gross, 0) AS DECIMAL(38,2)) AS difference
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id
"""

PAYMENT_TYPE_SUMMARY_SQL = f"""
WITH g AS (
  SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
         sum(payment_value) AS value, avg(payment_installments) AS inst
  FROM order_payments GROUP BY payment_type
), c AS (SELECT *, {cents('value')} AS vc, sum({cents('value')}) OVER () AS tc FROM g)
SELECT payment_type, CAST(payments AS BIGINT) AS payments, CAST(orders AS BIGINT) AS orders,
       CAST(value AS DECIMAL(38,2)) AS total_value, CAST(inst AS DOUBLE) AS avg_installments,
       {half_up('10000 * vc', 'tc', 2)} AS value_share_percent
FROM c ORDER BY total_value DESC NULLS LAST, payment_type
"""

GEOLOCATION_ZIP_CENTROIDS_SQL = """
WITH r AS (
  SELECT geolocation_zip_code_prefix AS z, count(*) AS n_rows
  FROM geolocation GROUP BY 1
), p AS (
  SELECT z, count(*) AS n_points, avg(lat) AS mean_lat, avg(lng) AS mean_lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix AS z, geolocation_lat AS lat,
               geolocation_lng AS lng
        FROM geolocation WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL)
  GROUP BY 1
)
SELECT r.z AS zip_code_prefix, CAST(r.n_rows AS BIGINT) AS n_rows,
       CAST(coalesce(p.n_points, 0) AS BIGINT) AS n_points, p.mean_lat, p.mean_lng
FROM r LEFT JOIN p ON r.z IS NOT DISTINCT FROM p.z
"""

CUSTOMER_LOCATIONS_SQL = f"""
WITH c AS ({GEOLOCATION_ZIP_CENTROIDS_SQL})
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix,
       customer_state, c.mean_lat AS lat, c.mean_lng AS lng
FROM customers LEFT JOIN c ON customers.customer_zip_code_prefix = c.zip_code_prefix
"""

ORDERS_PER_PERSON_SQL = """
WITH per AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_id IS NOT NULL
  GROUP BY 1
)
SELECT CAST(n AS BIGINT) AS n_orders, CAST(count(*) AS BIGINT) AS persons FROM per GROUP BY n
"""

TABLE_PREVIEW_ROWS = 5
