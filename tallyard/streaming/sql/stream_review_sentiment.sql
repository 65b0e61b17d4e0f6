SELECT product_id, date_trunc('month', review_time)::DATE AS month_start, count(*) AS reviews,
    count(*) FILTER (food_reviews.score IN ('1.0', '2.0')) AS low_reviews,
    count(direction) AS scored_reviews,
    count(*) FILTER (direction = 'positive') AS positive_reviews,
    round(avg(scored.mean_polarity), 9) AS mean_polarity
FROM food_reviews LEFT JOIN ({{review_lexicon_sentiment}}) AS scored USING (review_id)
WHERE product_id IS NOT NULL AND review_time IS NOT NULL GROUP BY ALL
