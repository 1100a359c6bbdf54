"""Categories bought together, and the look at every table and mart."""

from __future__ import annotations

from martlens.plans import insights, insights_sql, loads, marts
from martlens.plans.commerce import approx_state_unique_customers
from martlens.plans.mart_views import MART_VIEWS
from martlens.schemas import MARKETPLACE
from martlens.sources.tables import read_table
from tests.conftest import assert_same_rows, duckdb_rows, spark_rows


def test_categories_bought_together(spark, sf_mid):
    items = spark.createDataFrame(
        [("o1", "a"), ("o1", "a"), ("o1", "b"), ("o1", "c"), ("o2", "a"), ("o2", "b2"), ("o3", "b"), ("o4", "n"), ("o5", "x")],
        "order_id string, product_id string")
    products = spark.createDataFrame([("a", "casa"), ("b", "bebes"), ("b2", "bebes"), ("c", "Zeta"), ("n", None)],
                                     "product_id string, product_category_name string")
    english = spark.createDataFrame([("casa", "home")], "product_category_name string, product_category_name_english string")
    got = sorted(map(tuple, insights.categories_bought_together(items, products, english).collect()))
    # Three orders hold a category: o1 (Zeta, bebes, home), o2 (bebes, home) and o3 (bebes).
    assert got == [("Zeta", "bebes", 1, 1, 3, 1.0), ("Zeta", "home", 1, 1, 2, 1.5), ("bebes", "home", 2, 3, 2, 1.0)]
    assert_same_rows(spark_rows(insights.categories_bought_together_job(spark, sf_mid)),
                     duckdb_rows(insights_sql.CATEGORIES_BOUGHT_TOGETHER_SQL, sf_mid,
                                 ["order_items", "products", "product_category_translation"]))


def test_previews_show_whole_rows_in_order(spark, sf_mid):
    shown = {}
    for r in loads.marketplace_previews_job(spark, sf_mid).collect():
        shown.setdefault((r.source, r.row_no), {})[r.column_name] = r.value
    assert {s for s, _ in shown} == {*MARKETPLACE, *MART_VIEWS}
    assert all(sum(s == name for s, _ in shown) == 5 for name in MARKETPLACE)
    months = marts.monthly_sales_job(spark, sf_mid).limit(10).collect()
    for n, row in enumerate(months, 1):
        assert shown["sales_monthly_analysis", n] == {c: str(v) for c, v in row.asDict().items()}
    for name in MARKETPLACE:
        stored = read_table(spark, sf_mid, name)
        texts = {tuple(r) for r in stored.select([stored[c].cast("string") for c in stored.columns]).collect()}
        assert all(tuple(v[c] for c in stored.columns) in texts for (s, _), v in shown.items() if s == name)


def test_states_keep_null_and_empty_apart(spark):
    orders = spark.createDataFrame([(f"o{i}", f"c{i}", "delivered") for i in range(3)],
                                   "order_id string, customer_id string, order_status string")
    customers = spark.createDataFrame([("c0", "u0", None), ("c1", "u1", ""), ("c2", "u2", "")],
                                      "customer_id string, customer_unique_id string, customer_state string")
    got = {tuple(r) for r in approx_state_unique_customers(orders, customers).collect()}
    assert got == {(None, 1, 1.0), ("", 2, 2.0)}
