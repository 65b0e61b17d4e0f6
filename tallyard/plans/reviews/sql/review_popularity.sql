SELECT score, if(
    product_reviews > (SELECT avg(n) FROM (
        SELECT count(*) AS n FROM food_reviews GROUP BY product_id)),
    'highly-reviewed', 'not highly-reviewed') AS popularity
FROM ({{reviews_with_product_count}})
