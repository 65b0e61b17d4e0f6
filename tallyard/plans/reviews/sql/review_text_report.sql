WITH food_reviews AS ({{review_dump_ingest}}),
uses AS (SELECT score, word, count(*) AS n FROM ({{review_words}}) GROUP BY ALL),
words AS (
    SELECT score, sum(n)::BIGINT AS word_uses, count(*) AS distinct_words,
        first(word ORDER BY n DESC, word) AS top_word
    FROM uses GROUP BY score)
SELECT score, count(*) AS reviews, count(DISTINCT product_id) AS products,
    count(DISTINCT user_id) AS reviewers, avg(word_count) AS mean_word_count,
    coalesce(max(word_uses), 0) AS word_uses, coalesce(max(distinct_words), 0) AS distinct_words,
    max(top_word) AS top_word, avg(compound) AS mean_compound, avg(polarity) AS mean_polarity
FROM ({{cleaned_reviews}})
JOIN ({{review_rule_sentiment}}) USING (review_id)
LEFT JOIN (SELECT review_id, mean_polarity AS polarity FROM ({{review_lexicon_sentiment}}))
    USING (review_id)
LEFT JOIN words USING (score)
WHERE score IS NOT NULL GROUP BY score
