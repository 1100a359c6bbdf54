"""Reference SQL for the query-log reports (DuckDB dialect).  Rows tied on
``event_time`` at the cut may be taken either way, so these state the result
only for logs without such ties."""

_COLUMNS = "query, query_duration_ms, memory_usage, read_rows, read_bytes"

RECENT_QUERIES_SQL = f"""
SELECT {_COLUMNS} FROM query_log WHERE type = 'QueryFinish'
ORDER BY event_time DESC LIMIT 5
"""

RECENT_QUERIES_MATCHING_SQL = f"""
SELECT {_COLUMNS} FROM query_log
WHERE type = 'QueryFinish' AND query LIKE '%person_data%'
ORDER BY event_time DESC LIMIT 5
"""

QUERY_TIMING_SUMMARY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name,
       (SELECT CAST(count(*) AS BIGINT) FROM query_log
        WHERE type = 'QueryFinish' AND contains(query, '{name}')) AS matched,
       CAST(avg(query_duration_ms) AS DOUBLE) AS mean_duration_ms,
       CAST(avg(read_rows) AS DOUBLE) AS mean_read_rows
FROM (SELECT * FROM query_log WHERE type = 'QueryFinish' AND contains(query, '{name}')
      ORDER BY event_time DESC LIMIT 5)""" for name in ("person_data", "person_data_opt",
                                                       "person_data_codec"))
