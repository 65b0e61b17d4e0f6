WITH boxed_values AS (
    SELECT method AS facet, score AS box, sentiment AS value
    FROM ({{sentiments}}) JOIN food_reviews USING (review_id))
SELECT facet AS method, box AS score, round(mean, 9) AS mean, n,
    round(COLUMNS('^(q1|median|q3|whisker_low|whisker_high)$'), 9), outliers
FROM ({{box_statistics}})
