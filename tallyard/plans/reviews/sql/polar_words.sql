SELECT review_id, word_no, word, weight
FROM ({{review_words}})
JOIN (FROM word_lists WHERE list_name = 'polarity' AND weight IS NOT NULL) USING (word)
