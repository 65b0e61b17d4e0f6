SELECT review_id, score, count(*) AS matched_words, avg(weight) AS mean_polarity,
    if(mean_polarity > 0, 'positive', 'negative') AS direction
FROM ({{polar_words}}) JOIN food_reviews USING (review_id) GROUP BY review_id, score
