"""The five marts against their reference SQL on the stored tables, plus the
small hand-made cases for thresholds, rounding, signs, fan-out and ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martlens.plans import marts, marts_sql
from martlens.schemas import CUSTOMERS, ORDER_ITEMS, ORDER_REVIEWS, PRODUCTS, \
    PRODUCT_CATEGORY_TRANSLATION, SELLERS, SHOP_ORDERS
from tests.conftest import assert_same_rows, duckdb_rows, spark_rows

COMMERCE = ["shop_orders", "order_items", "customers", "sellers", "products",
            "product_category_translation", "order_reviews"]

CASES = [
    (marts.monthly_sales_job, marts_sql.MONTHLY_SALES_SQL),
    (marts.state_ranking_job, marts_sql.STATE_RANKING_SQL),
    (marts.seller_performance_job, marts_sql.SELLER_PERFORMANCE_SQL),
    (marts.delivery_performance_job, marts_sql.DELIVERY_PERFORMANCE_SQL),
    (marts.delivery_performance_fixed_sign_job, marts_sql.DELIVERY_PERFORMANCE_FIXED_SIGN_SQL),
    (marts.category_analysis_job, marts_sql.CATEGORY_ANALYSIS_SQL),
    (marts.category_analysis_nulls_first_job, marts_sql.CATEGORY_ANALYSIS_NULLS_FIRST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_mart_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    actual = spark_rows(job(spark, data_dir))
    expected = duckdb_rows(sql, data_dir, COMMERCE)
    assert_same_rows(actual, expected)


def ts(text):
    return dt.datetime.fromisoformat(text)


def order(oid, cust, status="delivered", bought="2023-01-05 10:00:00", delivered=None,
          estimate="2023-01-20 00:00:00"):
    return (oid, cust, status, ts(bought), None, None,
            ts(delivered) if delivered else None, ts(estimate) if estimate else None)


def item(oid, n, price, freight, product="p1", seller="s1"):
    return (oid, n, product, seller, ts("2023-01-06 00:00:00"), Decimal(price), Decimal(freight))


def test_monthly_sales_counts_item_rows_and_keeps_strict_threshold(spark):
    orders = [order(f"o{k}", "c1") for k in range(11)]
    orders.append(order("x1", "c1", bought="2023-02-01 00:00:00"))
    items = [item(f"o{k}", 1, "10.00", "1.00") for k in range(11)]
    items += [item("x1", n, "5.00", "0.00") for n in range(1, 11)]
    o = spark.createDataFrame(orders, SHOP_ORDERS)
    i = spark.createDataFrame(items, ORDER_ITEMS)
    rows = marts.monthly_sales(o, i).collect()
    assert [r.year_month for r in rows] == ["2023-01"]
    assert rows[0].total_orders == 11
    assert rows[0].total_revenue == Decimal("121.00")
    assert rows[0].revenue_percentage == Decimal("100.00")
    assert rows[0].cumulative_revenue == Decimal("121.00")


def test_item_rows_not_orders(spark):
    o = spark.createDataFrame([order("o1", "c1")], SHOP_ORDERS)
    i = spark.createDataFrame([item("o1", 1, "10.00", "1.00"), item("o1", 2, "20.00", "2.00")],
                              ORDER_ITEMS)
    r = marts.monthly_sales(o, i, min_rows=0).collect()[0]
    assert (r.total_orders, r.total_revenue, r.avg_order_value) == \
        (2, Decimal("33.00"), Decimal("16.50"))
    c = spark.createDataFrame([("c1", "u1", "01234", "city", "SP")], CUSTOMERS)
    s = marts.state_ranking(o, c, i, min_orders=0).collect()[0]
    assert (s.total_orders, s.avg_order_value) == (1, Decimal("16.50"))


def test_half_up_rounding_is_exact(spark):
    # 3 rows of 0.01, 0.01 and 0.00 revenue: 0.02 / 3 = 0.00666.. -> 0.01
    o = spark.createDataFrame([order("o1", "c1")], SHOP_ORDERS)
    i = spark.createDataFrame([item("o1", 1, "0.01", "0.00"), item("o1", 2, "0.01", "0.00"),
                               item("o1", 3, "0.00", "0.00")], ORDER_ITEMS)
    r = marts.monthly_sales(o, i, min_rows=0).collect()[0]
    assert r.avg_order_value == Decimal("0.01")
    # 0.05 / 2 = 0.025 -> 0.03 (half away from zero)
    i2 = spark.createDataFrame([item("o1", 1, "0.05", "0.00"), item("o1", 2, "0.00", "0.00")],
                               ORDER_ITEMS)
    assert marts.monthly_sales(o, i2, min_rows=0).collect()[0].avg_order_value == Decimal("0.03")


def test_zero_revenue_gives_null_share(spark):
    o = spark.createDataFrame([order("o1", "c1")], SHOP_ORDERS)
    i = spark.createDataFrame([item("o1", 1, "0.00", "0.00")], ORDER_ITEMS)
    r = marts.monthly_sales(o, i, min_rows=0).collect()[0]
    assert r.revenue_percentage is None


def test_shipped_orders_count_only_for_sellers(spark):
    o = spark.createDataFrame([order("o1", "c1", status="shipped")], SHOP_ORDERS)
    i = spark.createDataFrame([item("o1", 1, "10.00", "1.00")], ORDER_ITEMS)
    s = spark.createDataFrame([("s1", "01000", None, "SP")], SELLERS)
    rows = marts.seller_performance(s, i, o, min_orders=0).collect()
    assert len(rows) == 1 and rows[0].seller_city is None
    assert rows[0].total_sales_value == Decimal("10.00")
    assert marts.monthly_sales(o, i, min_rows=0).count() == 0


def test_seller_threshold_and_ties(spark):
    orders, items, sellers = [], [], []
    for s, (n_orders, price) in {"a": (6, "5.00"), "b": (6, "5.00"), "c": (6, "1.00"),
                                 "d": (5, "9.00")}.items():
        sellers.append((s, "01000", "x", "SP"))
        for k in range(n_orders):
            orders.append(order(f"{s}{k}", "c1"))
            items.append(item(f"{s}{k}", 1, price, "0.00", seller=s))
    o = spark.createDataFrame(orders, SHOP_ORDERS)
    i = spark.createDataFrame(items, ORDER_ITEMS)
    rows = marts.seller_performance(spark.createDataFrame(sellers, SELLERS), i, o).collect()
    assert [(r.seller_id, r.sales_rank) for r in rows] == [("a", 1), ("b", 1), ("c", 3)]
    assert [r.market_share_percent for r in rows] == \
        [Decimal("45.45"), Decimal("45.45"), Decimal("9.09")]


def test_delay_sign_and_labels(spark):
    c = spark.createDataFrame([("c1", "u1", "01000", "x", "SP")], CUSTOMERS)
    early = [order(f"e{k}", "c1", bought="2023-01-01 08:00:00", delivered="2023-01-05 12:00:00",
                   estimate="2023-01-10 00:00:00") for k in range(11)]
    o = spark.createDataFrame(early, SHOP_ORDERS)
    r = marts.delivery_performance(o, c).collect()[0]
    assert (r.avg_delivery_delay_days, r.delivery_status, r.delayed_orders_count) == \
        (5.0, "Delayed", 0)
    f = marts.delivery_performance(o, c, fix_delay_sign=True).collect()[0]
    assert (f.avg_delivery_delay_days, f.delivery_status) == (-5.0, "Early")


def test_label_reads_unrounded_delay(spark):
    c = spark.createDataFrame([("c1", "u1", "01000", "x", "SP")], CUSTOMERS)
    rows = [order("a0", "c1", delivered="2023-01-09 10:00:00", estimate="2023-01-10 00:00:00")]
    rows += [order(f"a{k}", "c1", delivered="2023-01-10 15:00:00", estimate="2023-01-10 00:00:00")
             for k in range(1, 25)]
    r = marts.delivery_performance(spark.createDataFrame(rows, SHOP_ORDERS), c).collect()[0]
    # One day early in 25 orders: mean 0.04 shows as 0.0 but is positive.
    assert (r.avg_delivery_delay_days, r.delivery_status) == (0.0, "Delayed")
    # Delivered 15:00 on the estimate day: late by timestamp, 0 days by date.
    assert r.delayed_orders_count == 24


def test_category_reviews_fan_out_and_null_scores(spark):
    p = spark.createDataFrame([("p1", "cat_a", None, None, None, None, None, None, None),
                               ("p2", "cat_b", None, None, None, None, None, None, None),
                               ("p3", None, None, None, None, None, None, None, None)], PRODUCTS)
    t = spark.createDataFrame([("cat_a", "Category A")], PRODUCT_CATEGORY_TRANSLATION)
    o = spark.createDataFrame([order("o1", "c1"), order("o2", "c1"), order("o3", "c1")],
                              SHOP_ORDERS)
    i = spark.createDataFrame([item("o1", 1, "10.00", "0.00", product="p1"),
                               item("o2", 1, "4.00", "0.00", product="p2"),
                               item("o3", 1, "4.00", "0.00", product="p3")], ORDER_ITEMS)
    rv = spark.createDataFrame(
        [("r1", "o1", 1, None, None, ts("2023-02-01 00:00:00"), ts("2023-02-02 00:00:00")),
         ("r2", "o1", 5, None, None, ts("2023-02-01 00:00:00"), ts("2023-02-02 00:00:00"))],
        ORDER_REVIEWS)
    rows = {r.category_name: r for r in marts.category_analysis(p, t, i, rv, o, min_rows=0).collect()}
    assert set(rows) == {"Category A", "cat_b"}
    a, b = rows["Category A"], rows["cat_b"]
    assert (a.total_orders, a.category_revenue, a.avg_review_score, a.low_score_percentage) == \
        (2, Decimal("20.00"), 3.0, Decimal("50.00"))
    assert (b.avg_review_score, b.low_score_percentage, b.satisfaction_rank) == \
        (None, Decimal("0.00"), 2)
    first = {r.category_name: r.satisfaction_rank
             for r in marts.category_analysis(p, t, i, rv, o, min_rows=0, nulls_first=True).collect()}
    assert first == {"cat_b": 1, "Category A": 2}


def test_seller_rank_equals_a_window_rank(spark, sf_mid):
    t = {n: spark.read.parquet(f"{sf_mid}/{n}.parquet") for n in ("sellers", "order_items", "shop_orders")}
    rows = marts.seller_performance(t["sellers"], t["order_items"], t["shop_orders"], min_orders=0).collect()
    sales = [r.total_sales_value for r in rows]
    assert len(rows) > 10
    assert all(r.sales_rank == 1 + sum(s > r.total_sales_value for s in sales) for r in rows)


def _orders_items(n_orders, state_of=lambda k: "SP", rows_per_order=1):
    orders, items = [], []
    for k in range(n_orders):
        orders.append(order(f"o{k}", f"c{k}", delivered="2023-01-08 00:00:00"))
        for j in range(rows_per_order):
            items.append(item(f"o{k}", j + 1, "10.00", "1.00"))
    return orders, items


def test_state_threshold_is_strict(spark):
    orders, items = _orders_items(50)
    more, more_items = _orders_items(51)
    orders += [(f"x{r[0]}",) + r[1:] for r in more]
    items += [(f"x{r[0]}",) + r[1:] for r in more_items]
    cust = [(f"c{k}", f"u{k}", "01000", "a", "SP") for k in range(50)]
    o = spark.createDataFrame([r if r[0].startswith("o") else (r[0], "cx" + r[1][1:]) + r[2:]
                               for r in orders], SHOP_ORDERS)
    c = spark.createDataFrame(cust + [(f"cx{k}", f"v{k}", "01000", "b", "RJ") for k in range(51)],
                              CUSTOMERS)
    rows = marts.state_ranking(o, c, spark.createDataFrame(items, ORDER_ITEMS)).collect()
    assert [(r.state, r.total_orders, r.revenue_share_percent) for r in rows] == \
        [("RJ", 51, Decimal("100.00"))]


def test_delivery_and_category_thresholds_are_strict(spark):
    c = spark.createDataFrame([("c1", "u1", "01000", "x", "SP"), ("c2", "u2", "01000", "x", "RJ")],
                              CUSTOMERS)
    ten = [order(f"a{k}", "c1", delivered="2023-01-08 00:00:00") for k in range(10)]
    eleven = [order(f"b{k}", "c2", delivered="2023-01-08 00:00:00") for k in range(11)]
    rows = marts.delivery_performance(spark.createDataFrame(ten + eleven, SHOP_ORDERS), c).collect()
    assert [(r.customer_state, r.total_orders) for r in rows] == [("RJ", 11)]
    p = spark.createDataFrame([("p1", "ten", None, None, None, None, None, None, None),
                               ("p2", "eleven", None, None, None, None, None, None, None)], PRODUCTS)
    t = spark.createDataFrame([], PRODUCT_CATEGORY_TRANSLATION)
    o = spark.createDataFrame(ten + eleven, SHOP_ORDERS)
    i = spark.createDataFrame([item(f"a{k}", 1, "1.00", "0.00", product="p1") for k in range(10)]
                              + [item(f"b{k}", 1, "1.00", "0.00", product="p2") for k in range(11)],
                              ORDER_ITEMS)
    rv = spark.createDataFrame([], ORDER_REVIEWS)
    rows = marts.category_analysis(p, t, i, rv, o).collect()
    assert [(r.category_name, r.total_orders, r.avg_review_score, r.satisfaction_rank) for r in rows] \
        == [("eleven", 11, None, 1)]
