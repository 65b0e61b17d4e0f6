WITH cells AS (
    SELECT column_name, value FROM food_reviews
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_id, user_id, score, review_text))),
leaders AS (
    SELECT column_name, list(value ORDER BY n DESC, value)[:4] AS texts,
        list(n ORDER BY n DESC, value)[:4] AS counts
    FROM (SELECT *, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL)
    WHERE column_name <> 'review_text' GROUP BY column_name)
SELECT column_name, count(*) - count(value) AS missing_count,
    count(value) / count(*) AS complete_rate,
    min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (regexp_full_match(value, '[[:space:]]+')) AS blank_count,
    count(DISTINCT value) AS distinct_count,
    coalesce(any_value(texts), []) AS top_values, coalesce(any_value(counts), []) AS top_counts
FROM cells LEFT JOIN leaders USING (column_name) GROUP BY column_name
