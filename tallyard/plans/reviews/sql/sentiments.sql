SELECT 'rule' AS method, review_id, compound AS sentiment FROM ({{review_rule_sentiment}})
UNION ALL SELECT 'lexicon', review_id, mean_polarity
FROM food_reviews LEFT JOIN ({{review_lexicon_sentiment}}) USING (review_id)
