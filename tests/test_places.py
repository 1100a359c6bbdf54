"""City names and deliveries by distance, on made-up places."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from martlens.plans import places
from tests.conftest import assert_same_rows, duckdb_rows, spark_rows


def test_city_spellings_share_their_commonest_name(spark):
    spellings = ["São  Paulo", "SAO PAULO", "sao paulo", "são　paulo ", "SAO PAULO", "São  Paulo", None]
    one = spark.createDataFrame([("SP", s) for s in spellings], "st string, c string")
    two = spark.createDataFrame([("RJ", "sao paulo"), ("RJ", "Rio\tBranco"), (None, " x"), (None, "X")],
                                "st string, c string")
    rows = places.standard_city_names((one, "st", "c"), (two, "st", "c")).collect()
    got = {(r.state, r.spelling): (r.rows, r.standard_name) for r in rows}
    # SAO PAULO and São  Paulo have two rows each; S, A comes before S, ã by code point.
    assert got == {("SP", "São  Paulo"): (2, "SAO PAULO"), ("SP", "SAO PAULO"): (2, "SAO PAULO"),
                   ("SP", "sao paulo"): (1, "SAO PAULO"), ("SP", "são　paulo "): (1, "SAO PAULO"),
                   ("RJ", "sao paulo"): (1, "sao paulo"), ("RJ", "Rio\tBranco"): (1, "Rio Branco"),
                   (None, " x"): (1, "x"), (None, "X"): (1, "x")}


def test_great_circle(spark):
    rows = [(0.0, 0.0, 0.0, 90.0), (90.0, 5.0, -90.0, 77.0), (10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 91.0, 0.0),
            (0.0, 181.0, 0.0, 0.0), (None, 0.0, 0.0, 0.0)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in frame.select(places.great_circle_km(*map(F.col, "abcd"))).collect()]
    assert math.isclose(got[0], 6371 * math.pi / 2) and math.isclose(got[1], 6371 * math.pi)
    assert got[2:] == [0.0, None, None, None]


def test_distance_report_equals_sql(spark, sf_mid, odd_dir):
    tables = ["order_items", "shop_orders", "customers", "sellers", "geolocation"]
    for folder in (sf_mid, odd_dir):
        got = spark_rows(places.delivery_by_distance_job(spark, folder))
        assert_same_rows(got, duckdb_rows(places.DELIVERY_BY_DISTANCE_SQL, folder, tables))
