"""Reference SQL for the person-table layout jobs (DuckDB dialect): every copy
holds the person rows unchanged, and queries A and B give the same rows on
every layout."""

from martlens.plans.cohorts_sql import COHORT_BY_BIRTH_RANGE_SQL, COHORT_MARRIED_SQL

PERSONS_COPY_SQL = """
SELECT id, region, date_birth, gender, is_marital, dt_create FROM persons
"""

COHORTS_ON_LAYOUTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{layout}' AS layout, 'A' AS query, region, cnt_male, cnt_female "
    f"FROM ({COHORT_BY_BIRTH_RANGE_SQL})\nUNION ALL\n"
    f"SELECT '{layout}' AS layout, 'B' AS query, CAST(NULL AS VARCHAR) AS region, cnt_male, "
    f"cnt_female FROM ({COHORT_MARRIED_SQL})"
    for layout in ("date_birth", "region_date_birth", "date_birth_codec"))
