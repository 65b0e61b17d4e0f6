WITH cells AS (FROM ({{word_counts}}) JOIN ({{band_members}}) USING (review_id)),
target AS (SELECT band, review_id, uses AS finds FROM cells WHERE word = 'find'),
sizes AS (SELECT band, count(DISTINCT review_id) AS n FROM cells GROUP BY band),
target_sums AS (SELECT band, sum(finds) AS y, sum(finds * finds) AS yy FROM target GROUP BY band),
sums AS (
    SELECT band, word, sum(uses) AS x, sum(uses * uses) AS xx,
        coalesce(sum(uses * finds), 0) AS xy, count(finds) AS shared_reviews
    FROM cells LEFT JOIN target USING (band, review_id) WHERE word <> 'find' GROUP BY ALL)
SELECT band, word,
    (n * xy - x * y) / nullif(sqrt((n * xx - x * x) * (n * yy - y * y)), 0) AS r, shared_reviews
FROM sums JOIN sizes USING (band) JOIN target_sums USING (band)
WHERE r >= 0.15
