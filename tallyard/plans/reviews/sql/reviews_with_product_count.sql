SELECT review_id, product_id, score, count(*) OVER (PARTITION BY product_id) AS product_reviews
FROM food_reviews
