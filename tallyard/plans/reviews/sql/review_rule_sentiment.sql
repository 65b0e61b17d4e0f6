SELECT review_id, s / sqrt(s * s + 15) AS compound
FROM (
    SELECT review_id, if(abs(total) <= 1e-9, 0, total + sign(total) * emphasis) AS s
    FROM food_reviews LEFT JOIN ({{rule_sums}}) USING (review_id))
