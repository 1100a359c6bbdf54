"""The forecast of late deliveries: what it learns from, what it scores, and how well."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from martlens.plans.forecast import late_delivery_forecast

DDL = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
       "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")


def made_up_orders(n, seed=3):
    """Orders that are late the likelier the fewer days they are given, and more often in state B."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        bought = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 240))
        allowed = rng.randrange(5, 40)
        estimate = dt.datetime.combine(bought.date(), dt.time()) + dt.timedelta(days=allowed)
        late = rng.random() < (0.6 if i % 2 else 0.2) * (1 - allowed / 45)
        rows.append((f"o{i}", f"c{i % 2}", "delivered", bought,
                     estimate + dt.timedelta(days=1 if late else -1), estimate))
    return rows


def auc(pairs):
    late, fine = [p for p, y in pairs if y], [p for p, y in pairs if not y]
    return sum((a > b) + 0.5 * (a == b) for a in late for b in fine) / (len(late) * len(fine))


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([("c0", "A"), ("c1", "B")], "customer_id string, customer_state string")


def test_late_orders_score_higher_and_the_mean_fits(spark, customers):
    orders = spark.createDataFrame(made_up_orders(4000), DDL)
    rows = late_delivery_forecast(orders, customers).collect()
    days = {r.order_id: r.d for r in orders.select(
        "order_id", F.expr("date_diff(order_estimated_delivery_date, order_purchase_timestamp)").alias("d")).collect()}
    assert auc([(r.late_probability, r.late) for r in rows]) > auc([(-days[r.order_id], r.late) for r in rows]) + 0.03
    share = sum(r.late for r in rows) / len(rows)
    assert abs(sum(r.late_probability for r in rows) / len(rows) - share) < 0.05


def test_scores_rest_on_what_is_known_at_purchase(spark, customers):
    rows = made_up_orders(600)
    new = [("x1", None, "created", dt.datetime(2024, 6, 1), None, dt.datetime(2024, 6, 20)),
           ("x2", "c9", "delivered", dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1), dt.datetime(2024, 6, 20)),
           ("x3", None, "delivered", dt.datetime(2024, 5, 31, 23, 59), None, dt.datetime(2024, 6, 20))]
    changed = [(f"{r[0]}", r[1], "shipped", r[3], None, r[5]) if r[3] >= dt.datetime(2024, 6, 1) else r for r in rows]
    score = lambda data: {r.order_id: (r.late, r.late_probability) for r in late_delivery_forecast(
        spark.createDataFrame(data + new + new[:1], DDL), customers).collect()}
    first, second = score(rows), score(changed)
    assert {k: v[1] for k, v in first.items()} == pytest.approx({k: v[1] for k, v in second.items()})
    assert first["x1"][0] is None and first["x2"][0] == 1 and "x3" not in first
    assert first["x1"][1] == first["x2"][1] and all(0 <= p <= 1 for _, p in first.values())


def test_without_past_orders_or_with_one_outcome(spark, customers):
    new = [("n", "c0", "created", dt.datetime(2024, 7, 1), None, dt.datetime(2024, 7, 20))]
    past = [(f"p{i}", "c0", "delivered", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 9))
            for i in range(5)]
    score = lambda data: [tuple(r) for r in late_delivery_forecast(spark.createDataFrame(data, DDL), customers).collect()]
    assert score(new) == [("n", None, 0.5)] and score(new + past) == [("n", None, 0.0)] and score(past) == []
