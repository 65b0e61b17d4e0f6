SELECT review_id, word, count(*) AS uses FROM ({{review_words}}) GROUP BY ALL
