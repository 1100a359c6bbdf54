"""Reference SQL for the cohort queries and bucket summaries (DuckDB dialect)."""

_COUNTS = """
  CAST(count_if(gender = 1 AND year(DATE '2025-12-31') - year(date_birth) BETWEEN 20 AND 40)
       AS BIGINT) AS cnt_male,
  CAST(count_if(gender = 0 AND year(DATE '2025-12-31') - year(date_birth) BETWEEN 18 AND 30)
       AS BIGINT) AS cnt_female"""

COHORT_BY_BIRTH_RANGE_SQL = f"""
SELECT region, {_COUNTS}
FROM persons
WHERE date_birth BETWEEN DATE '2000-01-01' AND DATE '2000-01-31'
  AND region IN ('20', '25', '43', '59')
GROUP BY region
"""

COHORT_MARRIED_SQL = f"""
SELECT {_COUNTS}
FROM persons WHERE is_marital = 1 AND region = '80'
GROUP BY region
"""

BUCKET_SUMMARY_SQL = """
SELECT str_col, CAST(count(DISTINCT uuid_col) AS BIGINT) AS unique_uuids,
       CAST(sum(int_col) AS BIGINT) AS total_int
FROM sample_rows GROUP BY str_col
"""

GENERATED_TABLE_COUNTS_SQL = """
SELECT 'persons' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM persons
UNION ALL
SELECT 'sample_rows', CAST(count(*) AS BIGINT) FROM sample_rows
"""
