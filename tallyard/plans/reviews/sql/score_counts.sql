SELECT score, count(*) AS reviews FROM food_reviews GROUP BY score
