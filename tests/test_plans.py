"""Plan shape: filters and column selections reach the Parquet scan, query
plans hold no Python evaluation, and the large-table rank is partitioned."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from martlens.operators.ranking import global_rank
from martlens.plans import cohorts, commerce, marts, text


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cohort_filters_reach_the_scan(spark, sf_mid):
    a = plan(cohorts.cohort_by_birth_range_job(spark, sf_mid))
    assert "GreaterThanOrEqual(date_birth,2000-01-01)" in a and "In(region, [20,25,43,59])" in a
    assert "ReadSchema: struct<region:string,date_birth:date,gender:smallint>" in a
    b = plan(cohorts.cohort_married_job(spark, sf_mid))
    assert "EqualTo(region,80)" in b and "EqualTo(is_marital,1)" in b


def test_marts_read_only_needed_columns(spark, sf_mid):
    p = plan(marts.monthly_sales_job(spark, sf_mid))
    assert "ReadSchema: struct<order_id:string,price:decimal(10,2),freight_value:decimal(10,2)>" in p
    assert "EqualTo(order_status,delivered)" in p


def test_no_python_in_query_plans(spark, sf_mid):
    for df in (marts.category_analysis_job(spark, sf_mid), text.word_count_job(spark, sf_mid),
               commerce.commerce_orphan_check_job(spark, sf_mid)):
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p and "MapInArrow" not in p


def test_global_rank_windows_are_partitioned(spark):
    df = spark.range(1000).select((F.col("id") % 37).cast("double").alias("v"))
    p = plan(global_rank(df, "v", "rk"))
    windows = [line for line in p.splitlines() if line.strip().startswith("Arguments") and
               "windowspecdefinition" in line]
    assert any("_range" in w for w in windows)
    assert "hashpartitioning(_range" in p
