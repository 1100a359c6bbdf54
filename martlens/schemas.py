"""Declared schemas of the marketplace, person, sample and query-log tables.

Money is ``decimal(10,2)``; times are zone-less timestamps; zip prefixes are
strings so leading zeros survive; the misspelt ``lenght`` columns keep the
source's spelling.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()
S = T.StringType()
I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", S), ("geolocation_lat", T.DoubleType()),
    ("geolocation_lng", T.DoubleType()), ("geolocation_city", S), ("geolocation_state", S))

CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S))

SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S))

PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
    ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
    ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I))

PRODUCT_CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S), ("product_category_name_english", S))

SHOP_ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", TS),
    ("order_approved_at", TS), ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS), ("order_estimated_delivery_date", TS))

ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY))

ORDER_PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", MONEY))

ORDER_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS))

PERSONS = _schema(
    ("id", T.LongType()), ("region", S), ("date_birth", T.DateType()), ("gender", T.ShortType()),
    ("is_marital", T.ShortType()), ("dt_create", TS))

SAMPLES = _schema(
    ("int_col", T.LongType()), ("uuid_col", S), ("dt_col", TS), ("str_col", S))

SAMPLE_ROWS = _schema(
    ("int_col", T.LongType()), ("uuid_col", S), ("dt_col", TS), ("str_col", S),
    ("batch_id", T.LongType()))

QUERY_LOG = _schema(
    ("event_time", TS), ("type", S), ("query", S), ("query_duration_ms", T.LongType()),
    ("memory_usage", T.LongType()), ("read_rows", T.LongType()), ("read_bytes", T.LongType()))

# Order lines with what hangs on them, as stored by ``plans.order_lines``.
ORDER_LINES = _schema(
    ("order_id", S), ("order_item_id", I), ("purchase_month", S), ("order_status", S),
    ("customer_unique_id", S), ("customer_state", S), ("seller_state", S), ("category_name", S),
    ("price", MONEY), ("freight_value", MONEY), ("missing", S))

# The nine marketplace tables in load order, keyed by their table names.
MARKETPLACE = {
    "geolocation": GEOLOCATION,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "product_category_translation": PRODUCT_CATEGORY_TRANSLATION,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
}

DECLARED = {
    **MARKETPLACE,
    "persons": PERSONS,
    "sample_rows": SAMPLE_ROWS,
    "query_log": QUERY_LOG,
}
