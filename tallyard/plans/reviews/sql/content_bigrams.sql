WITH lemmas AS (FROM word_lists WHERE list_name = 'lemma'),
stop_words AS (SELECT word FROM word_lists WHERE list_name = 'stop_basic')
SELECT review_id,
    coalesce(one.replacement, token_1) || ' ' || coalesce(two.replacement, token_2) AS bigram
FROM ({{token_pairs}})
LEFT JOIN lemmas AS one ON one.word = token_1
LEFT JOIN lemmas AS two ON two.word = token_2
WHERE token_1 NOT IN (FROM stop_words) AND token_2 NOT IN (FROM stop_words)
