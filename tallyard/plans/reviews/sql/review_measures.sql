SELECT 'score' AS measure, try_cast(score AS DOUBLE) AS value FROM food_reviews
    WHERE score IN ('1.0', '2.0', '3.0', '4.0', '5.0')
UNION ALL SELECT 'word_count', word_count FROM ({{cleaned_reviews}}) WHERE word_count IS NOT NULL
UNION ALL SELECT 'reviews_per_product', count(*) FROM food_reviews GROUP BY product_id
UNION ALL SELECT 'reviews_per_user', count(*) FROM food_reviews GROUP BY user_id
