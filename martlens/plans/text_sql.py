"""Reference SQL for the text counts (DuckDB dialect)."""

# Tokens split on space, tab, LF, CR and FF only.
_TOKENS = "regexp_split_to_array(coalesce({col}, ''), '[ \\t\\n\\r\\f]+')"

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest({_TOKENS.format(col='text')}) AS word FROM documents)
WHERE word <> ''
GROUP BY word
"""

TERM_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total
FROM ({WORD_COUNT_SQL}) c
WHERE contains(lower(word), 'the')
"""

REVIEW_WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest({_TOKENS.format(col='review_comment_message')}) AS word FROM order_reviews)
WHERE word <> ''
GROUP BY word
"""
