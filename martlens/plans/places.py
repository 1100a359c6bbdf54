"""Reports on places: standard city names, and deliveries by the distance they travel."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.functions.dates import day_diff
from martlens.plans.commerce import zip_centroids
from martlens.sources.tables import read_tables

EARTH_RADIUS_KM = 6371.0


def city_key(name: str) -> str:
    """What all spellings of a city share: lower case, no accents, single spaces. Any kind of Unicode
    white space counts as a space, in any normal form."""
    letters = unicodedata.normalize("NFD", name.lower())
    return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())


def standard_city_names(*places: tuple[DataFrame, str, str]) -> DataFrame:
    """One row per state and spelling, from tables given with their state and city columns: ``rows``
    with that spelling, and ``standard_name``, the city's spelling with most rows (the first by code
    point on a tie), trimmed and with single spaces. Null cities are left out.

    Rows are counted per spelling before any text work, so the Python step sees each spelling once.
    """
    counted = None
    for table, state, city in places:
        part = table.where(F.col(city).isNotNull()).select(F.col(state).alias("state"), F.col(city).alias("spelling"))
        counted = part if counted is None else counted.union(part)
    counted = counted.groupBy("state", "spelling").agg(F.count("*").alias("rows"))

    @F.pandas_udf("key string, tidy string")
    def forms(names: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"key": names.map(city_key), "tidy": names.map(lambda n: " ".join(n.split()))})

    usual = Window.partitionBy("state", "form.key").orderBy(F.desc("rows"), "spelling")
    return (counted.withColumn("form", forms("spelling"))
            .select("state", "spelling", "rows", F.first("form.tidy").over(usual).alias("standard_name")))


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance of two points on a sphere of the earth's mean radius; null if either is no place."""
    valid = (F.greatest(F.abs(lat1), F.abs(lat2)) <= 90) & (F.greatest(F.abs(lng1), F.abs(lng2)) <= 180)
    present = lat1.isNotNull() & lng1.isNotNull() & lat2.isNotNull() & lng2.isNotNull()
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return F.when(present & valid, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))


def delivery_by_distance(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                         geolocation: DataFrame, step_km: int = 100) -> DataFrame:
    """Delivered item rows by the distance from seller to customer, in steps of ``step_km``; null where
    a zip prefix has no point or its point is no place. Repeated rows join as they stand.

    Items are summed per seller and customer prefix before they join the sellers, so a busy seller
    joins as a few rows, and once more per pair of prefixes before they join the points.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    done = (orders.where((F.col("order_status") == "delivered") & delivered.isNotNull())
            .select("order_id", "customer_id", day_diff(delivered, bought).alias("days"),
                    (delivered > F.col("order_estimated_delivery_date")).cast("int").alias("late"))
            .join(customers.select("customer_id", F.col("customer_zip_code_prefix").alias("to_zip")), "customer_id"))
    sums = ("item_rows", "days", "timed", "freight", "paid", "late")
    total = [F.sum(c).alias(c) for c in sums]
    pairs = (items.select("order_id", "seller_id", "freight_value").join(done, "order_id")
             .groupBy("seller_id", "to_zip")
             .agg(F.count("*").alias("item_rows"), F.sum("days").alias("days"), F.count("days").alias("timed"),
                  F.sum("freight_value").alias("freight"), F.count("freight_value").alias("paid"),
                  F.sum("late").alias("late"))
             .join(sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("from_zip")), "seller_id")
             .groupBy("from_zip", "to_zip").agg(*total))
    points = zip_centroids(geolocation)
    for end in ("from", "to"):
        pairs = pairs.join(points.select(F.col("zip_code_prefix").alias(f"{end}_zip"),
                                         F.col("mean_lat").alias(f"{end}_lat"), F.col("mean_lng").alias(f"{end}_lng")),
                           f"{end}_zip", "left")
    distance = great_circle_km(*map(F.col, ("from_lat", "from_lng", "to_lat", "to_lng")))
    return (pairs.groupBy((F.floor(distance / step_km) * step_km).cast("int").alias("distance_from_km")).agg(*total)
            .select("distance_from_km", "item_rows", (F.col("days") / F.col("timed")).alias("avg_delivery_days"),
                    (F.col("freight").cast("double") / F.col("paid")).alias("avg_freight"),
                    (100.0 * F.coalesce("late", F.lit(0)) / F.col("item_rows")).alias("late_percentage")))


def standard_city_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "customers", "sellers", "geolocation")
    return standard_city_names((t["customers"], "customer_state", "customer_city"),
                               (t["sellers"], "seller_state", "seller_city"),
                               (t["geolocation"], "geolocation_state", "geolocation_city"))


def delivery_by_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_by_distance(*read_tables(spark, data_dir, "order_items", "shop_orders", "customers", "sellers",
                                             "geolocation").values())


DELIVERY_BY_DISTANCE_SQL = """
WITH points AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM geolocation)
  GROUP BY 1 HAVING abs(lat) <= 90 AND abs(lng) <= 180
), rows AS (
  SELECT date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS days,
         i.freight_value, o.order_delivered_customer_date > o.order_estimated_delivery_date AS late,
         2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) AS km
  FROM order_items i JOIN shop_orders o USING (order_id) JOIN customers c USING (customer_id)
  JOIN sellers s USING (seller_id)
  LEFT JOIN points a ON a.zip = s.seller_zip_code_prefix LEFT JOIN points b ON b.zip = c.customer_zip_code_prefix
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
)
SELECT CAST(floor(km / 100) * 100 AS INTEGER) AS distance_from_km, count(*) AS item_rows, avg(days) AS avg_delivery_days,
       CAST(avg(freight_value) AS DOUBLE) AS avg_freight, 100.0 * count_if(late) / count(*) AS late_percentage
FROM rows GROUP BY 1
"""
