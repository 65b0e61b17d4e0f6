SELECT popularity, score, count(*) AS reviews,
    reviews / sum(reviews) OVER (PARTITION BY popularity) AS share
FROM (FROM ({{review_popularity}}) UNION ALL SELECT score, 'all' FROM food_reviews)
WHERE score IS NOT NULL GROUP BY popularity, score
