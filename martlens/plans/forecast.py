"""Learns from past deliveries which new orders will arrive after their estimated date."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.dates import day_diff, timestamp_ntz
from martlens.session import checkpointed
from martlens.sources.tables import read_tables

CATEGORIES = ("customer_state", "weekday")
NUMBERS = ("days_allowed", "hour")


def with_lateness(orders: DataFrame) -> DataFrame:
    """``orders`` without exact repeats, with ``late``: 1 or 0 for delivered orders with a delivery
    time, null for the others, whose outcome is not known."""
    delivered = F.col("order_delivered_customer_date")
    known = (F.col("order_status") == "delivered") & delivered.isNotNull()
    return orders.distinct().withColumn(
        "late", F.when(known, (delivered > F.col("order_estimated_delivery_date")).cast("int")))


def features(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """What is known when an order is placed: the days until the estimate, the time of purchase and
    the customer's state. Orders without a customer share a state of their own."""
    bought = F.col("order_purchase_timestamp")
    states = customers.groupBy("customer_id").agg(F.max("customer_state").alias("customer_state"))
    return orders.join(states, "customer_id", "left").select(
        "order_id", "late", F.coalesce(F.nullif("customer_state", F.lit("")), F.lit("(none)")).alias("customer_state"),
        F.date_format(bought, "E").alias("weekday"), F.hour(bought).cast("double").alias("hour"),
        F.coalesce(day_diff("order_estimated_delivery_date", bought), F.lit(0)).cast("double").alias("days_allowed"))


def late_delivery_forecast(orders: DataFrame, customers: DataFrame, from_day: dt.date = dt.date(2024, 6, 1)
                           ) -> DataFrame:
    """``late_probability`` for every order purchased from ``from_day`` on.

    A logistic regression learns from all orders that were purchased and delivered before that day,
    so nothing that happened later enters a score. With only one outcome among them, every score
    is that outcome, and without any such order every score is 0.5.
    """
    cut = timestamp_ntz(dt.datetime.combine(from_day, dt.time()))
    marked = with_lateness(orders)
    past = checkpointed(features(marked.where(F.col("late").isNotNull() & (F.col("order_purchase_timestamp") < cut)
                                              & (F.col("order_delivered_customer_date") < cut)), customers))
    new = features(marked.where(F.col("order_purchase_timestamp") >= cut), customers)
    if past.isEmpty():
        return new.select("order_id", "late", F.lit(0.5).alias("late_probability"))
    steps = [StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_index" for c in CATEGORIES], handleInvalid="keep"),
             OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORIES], outputCols=[f"{c}_set" for c in CATEGORIES],
                           dropLast=False),
             VectorAssembler(inputCols=[*NUMBERS, *(f"{c}_set" for c in CATEGORIES)], outputCol="features"),
             LogisticRegression(labelCol="late", regParam=0.001)]
    scored = Pipeline(stages=steps).fit(past).transform(new)
    return scored.select("order_id", "late", vector_to_array("probability")[1].alias("late_probability"))


def late_delivery_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_delivery_forecast(*read_tables(spark, data_dir, "shop_orders", "customers").values())
