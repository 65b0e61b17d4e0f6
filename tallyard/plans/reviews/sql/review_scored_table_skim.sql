WITH scored AS (
    SELECT product_id, user_id, score, review_text, product_reviews::DOUBLE AS product_reviews,
        word_count::DOUBLE AS word_count, compound,
        if(product_reviews > (SELECT avg(n) FROM (
            SELECT count(*) AS n FROM food_reviews GROUP BY product_id)),
            'highly-reviewed', 'not highly-reviewed') AS popularity,
        unnest(CASE WHEN score = '5.0' THEN ['all', 'high']
            WHEN score IN ('1.0', '2.0') THEN ['all', 'low'] ELSE ['all'] END) AS band
    FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS product_reviews FROM food_reviews)
    JOIN ({{review_clean_text}}) USING (review_id)
    JOIN ({{review_rule_sentiment}}) USING (review_id)),
texts AS (
    SELECT band, column_name, value FROM scored UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (product_id, user_id, score, review_text, popularity))),
leaders AS (
    SELECT band, column_name, list(value ORDER BY n DESC, value)[:4] AS commonest,
        list(n ORDER BY n DESC, value)[:4] AS counts
    FROM (SELECT *, count(*) AS n FROM texts WHERE value IS NOT NULL GROUP BY ALL)
    WHERE column_name <> 'review_text' GROUP BY ALL),
numbers AS (
    SELECT band, column_name, value, least(4, coalesce(floor(5 * (value - min(value) OVER w)
        / nullif(max(value) OVER w - min(value) OVER w, 0)), 0)) AS bin
    FROM scored UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_reviews, word_count, compound))
    WINDOW w AS (PARTITION BY band, column_name))
SELECT band, column_name, 'text' AS kind, count(*) AS row_count,
    count(*) - count(value) AS missing_count, count(value) / count(*) AS complete_rate,
    min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (regexp_full_match(value, '[[:space:]]+')) AS blank_count,
    count(DISTINCT value) AS distinct_count,
    coalesce(any_value(commonest), []) AS top_values, coalesce(any_value(counts), []) AS top_counts
FROM texts LEFT JOIN leaders USING (band, column_name) GROUP BY band, column_name
UNION ALL BY NAME
SELECT band, column_name, 'numeric' AS kind, count(*) AS row_count,
    count(*) - count(value) AS missing_count, count(value) / count(*) AS complete_rate,
    avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS p0, quantile_cont(value, 0.25) AS p25,
    median(value) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS p100,
    if(mean IS NULL, NULL, [
        count(value) FILTER (bin = 0), count(value) FILTER (bin = 1), count(value) FILTER (bin = 2),
        count(value) FILTER (bin = 3), count(value) FILTER (bin = 4)]) AS histogram
FROM numbers GROUP BY band, column_name
