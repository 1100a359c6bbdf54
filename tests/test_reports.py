"""Text counts, data checks, commerce reports, cohorts and query-log reports
against reference SQL, plus hand-made cases for their edge rules."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from martlens.plans import (cohorts, cohorts_sql, commerce, commerce_sql, insights, insights_sql,
                            layouts, layouts_sql, loads, loads_sql, query_log, query_log_sql, text,
                            text_sql)
from martlens.schemas import PERSONS
from tests.conftest import assert_same_rows, duckdb_rows, spark_rows

TABLES = ["documents", "shop_orders", "order_items", "order_payments", "order_reviews",
          "customers", "sellers", "products", "product_category_translation", "geolocation",
          "persons", "sample_rows", "query_log"]

CASES = [
    (text.word_count_job, text_sql.WORD_COUNT_SQL),
    (text.term_total_job, text_sql.TERM_TOTAL_SQL),
    (text.review_word_count_job, text_sql.REVIEW_WORD_COUNT_SQL),
    (commerce.load_audit_job, commerce_sql.LOAD_AUDIT_SQL),
    (commerce.commerce_duplicate_check_job, commerce_sql.COMMERCE_DUPLICATE_CHECK_SQL),
    (commerce.commerce_orphan_check_job, commerce_sql.COMMERCE_ORPHAN_CHECK_SQL),
    (commerce.order_payment_reconciliation_job, commerce_sql.ORDER_PAYMENT_RECONCILIATION_SQL),
    (commerce.payment_type_summary_job, commerce_sql.PAYMENT_TYPE_SUMMARY_SQL),
    (commerce.geolocation_zip_centroids_job, commerce_sql.GEOLOCATION_ZIP_CENTROIDS_SQL),
    (commerce.customer_locations_job, commerce_sql.CUSTOMER_LOCATIONS_SQL),
    (commerce.orders_per_person_job, commerce_sql.ORDERS_PER_PERSON_SQL),
    (cohorts.cohort_by_birth_range_job, cohorts_sql.COHORT_BY_BIRTH_RANGE_SQL),
    (cohorts.cohort_married_job, cohorts_sql.COHORT_MARRIED_SQL),
    (cohorts.bucket_summary_job, cohorts_sql.BUCKET_SUMMARY_SQL),
    (cohorts.generated_table_counts_job, cohorts_sql.GENERATED_TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_report_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(sql, data_dir, TABLES))


def test_tokens_split_only_on_five_separators(spark):
    # \x0b (vertical tab) and \xa0 (no-break space) stay inside tokens.
    df = spark.createDataFrame([("Cat cat. concatenate\tdog",), (None,), ("a\x0bb\xa0c\r\n\fx  ",)],
                               "text string")
    got = {r.word: r.n for r in text.word_count(df, "text").collect()}
    assert got == {"Cat": 1, "cat.": 1, "concatenate": 1, "dog": 1, "a\x0bb\xa0c": 1, "x": 1}
    counts = text.word_count(df, "text")
    assert text.term_total(counts, "CAT").collect()[0].total == 3
    assert text.term_total(counts, "bird").collect()[0].total == 0


def test_approx_reports_within_tolerance(spark, sf_mid):
    exact = {r[0]: r[1] for r in duckdb_rows(
        "SELECT str_col, count(DISTINCT uuid_col) FROM sample_rows GROUP BY 1", sf_mid, TABLES)}
    for r in cohorts.approx_bucket_summary_job(spark, sf_mid).collect():
        assert abs(r.approx_unique_uuids - exact[r.str_col]) <= 0.05 * exact[r.str_col]
    exact_states = {r[0]: (r[1], r[2]) for r in duckdb_rows(
        "SELECT c.customer_state, count(DISTINCT o.order_id), count(DISTINCT c.customer_unique_id)"
        " FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id"
        " WHERE o.order_status = 'delivered' GROUP BY 1", sf_mid, TABLES)}
    rows = commerce.approx_state_unique_customers_job(spark, sf_mid).collect()
    assert {r.state for r in rows} == set(exact_states)
    for r in rows:
        orders, people = exact_states[r.state]
        assert r.delivered_orders == orders
        assert abs(r.approx_unique_customers - people) <= 0.05 * people


def test_delivery_quantiles_are_close_ranks(spark, sf_mid):
    days = duckdb_rows(
        "SELECT c.customer_state, list(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),"
        " CAST(o.order_delivered_customer_date AS DATE)) ORDER BY 1)"
        " FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id"
        " WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL"
        " AND o.order_delivered_customer_date IS NOT NULL GROUP BY 1", sf_mid, TABLES)
    by_state = {s: sorted(v) for s, v in days}
    for r in commerce.approx_delivery_days_quantiles_job(spark, sf_mid).collect():
        values = by_state[r.state]
        assert r.orders == len(values)
        slack = max(1, math.floor(0.01 * len(values)))
        for q, got in ((0.5, r.median_days), (0.9, r.p90_days)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= slack


def test_cohort_age_counts_year_boundaries(spark):
    rows = [(1, "20", dt.date(2000, 12, 31), 1, 0, None),
            (2, "20", dt.date(2000, 1, 1), 0, 1, None),
            (3, "99", dt.date(2000, 1, 2), 1, 1, None)]
    p = spark.createDataFrame(rows, PERSONS)
    a = cohorts.cohort_by_birth_range(p, dt.date(2000, 1, 1), dt.date(2000, 12, 31), ["20"],
                                      dt.date(2020, 1, 1)).collect()
    assert [(r.region, r.cnt_male, r.cnt_female) for r in a] == [("20", 1, 1)]
    assert cohorts.cohort_married(p, "77").count() == 0
    b = cohorts.cohort_married(p, "20", dt.date(2020, 1, 1)).collect()
    assert [(r.cnt_male, r.cnt_female) for r in b] == [(0, 1)]


def test_recent_queries_latest_finished(spark, sf_mid):
    got = query_log.recent_queries_job(spark, sf_mid).collect()
    expected = duckdb_rows(
        "SELECT query FROM query_log WHERE type = 'QueryFinish' ORDER BY event_time DESC LIMIT 5",
        sf_mid, TABLES)
    assert [r.query for r in got] == [e[0] for e in expected]
    matching = query_log.recent_queries_matching_job(spark, sf_mid).collect()
    assert len(matching) == 5 and all("person_data" in r.query for r in matching)


def test_query_timing_summary_three_rows(spark, sf_mid):
    rows = {r.table_name: r for r in query_log.query_timing_summary_job(spark, sf_mid).collect()}
    assert set(rows) == set(query_log.PERSON_TABLES)
    for name, r in rows.items():
        (matched,) = duckdb_rows(
            f"SELECT count(*) FROM query_log WHERE type = 'QueryFinish' AND contains(query, '{name}')",
            sf_mid, TABLES)[0]
        assert r.matched == matched
        (mean,) = duckdb_rows(
            f"SELECT avg(query_duration_ms) FROM (SELECT * FROM query_log WHERE type = 'QueryFinish'"
            f" AND contains(query, '{name}') ORDER BY event_time DESC LIMIT 5)", sf_mid, TABLES)[0]
        assert (r.mean_duration_ms is None and mean is None) or abs(r.mean_duration_ms - mean) < 1e-9


def test_reconciliation_law(spark, sf_mid):
    rows = commerce.order_payment_reconciliation_job(spark, sf_mid).collect()
    (paid, gross) = duckdb_rows(
        "SELECT (SELECT sum(payment_value) FROM order_payments WHERE order_id IS NOT NULL),"
        " (SELECT sum(price + freight_value) FROM order_items WHERE order_id IS NOT NULL)",
        sf_mid, TABLES)[0]
    assert sum(r.difference for r in rows) == paid - gross
    assert all(isinstance(r.items_gross, Decimal) for r in rows)


def test_table_preview(spark, sf_mid):
    rows = commerce.table_preview_job(spark, sf_mid).collect()
    assert len(rows) == 5 and len(rows[0]) == 8


INSIGHTS = [
    (insights.review_response_times_job, insights_sql.REVIEW_RESPONSE_TIMES_SQL),
    (insights.seller_state_flows_job, insights_sql.SELLER_STATE_FLOWS_SQL),
    (insights.freight_share_by_category_job, insights_sql.FREIGHT_SHARE_BY_CATEGORY_SQL),
    (insights.monthly_new_customers_job, insights_sql.MONTHLY_NEW_CUSTOMERS_SQL),
    (insights.installment_mix_by_state_job, insights_sql.INSTALLMENT_MIX_BY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", INSIGHTS, ids=[c[0].__name__ for c in INSIGHTS])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_insight_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(sql, data_dir, TABLES))


LAYOUT_CASES = [
    (layouts.persons_sorted_write_job, layouts_sql.PERSONS_COPY_SQL),
    (layouts.persons_recluster_job, layouts_sql.PERSONS_COPY_SQL),
    (layouts.persons_recompress_job, layouts_sql.PERSONS_COPY_SQL),
    (layouts.cohorts_on_layouts_job, layouts_sql.COHORTS_ON_LAYOUTS_SQL),
]


@pytest.mark.parametrize("job,sql", LAYOUT_CASES, ids=[c[0].__name__ for c in LAYOUT_CASES])
def test_layout_job_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_mid)), duckdb_rows(sql, sf_mid, TABLES))


LOG_CASES = [
    (query_log.recent_queries_job, query_log_sql.RECENT_QUERIES_SQL),
    (query_log.recent_queries_matching_job, query_log_sql.RECENT_QUERIES_MATCHING_SQL),
    (query_log.query_timing_summary_job, query_log_sql.QUERY_TIMING_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", LOG_CASES, ids=[c[0].__name__ for c in LOG_CASES])
def test_query_log_report_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_mid)), duckdb_rows(sql, sf_mid, TABLES))


def test_declared_columns_match_stored_tables(spark, sf_mid):
    assert_same_rows(spark_rows(loads.register_tables_job(spark, sf_mid)),
                     duckdb_rows(loads_sql.REGISTER_TABLES_SQL, sf_mid, TABLES))
