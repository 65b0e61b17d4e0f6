SELECT review_id, try_cast(score AS DOUBLE) AS score, review_time::DATE AS review_time
FROM food_reviews
