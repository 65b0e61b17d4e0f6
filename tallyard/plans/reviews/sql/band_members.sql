SELECT review_id, 'all' AS band FROM food_reviews
UNION ALL SELECT review_id, band FROM ({{review_bands}}) WHERE band IS NOT NULL
