WITH written AS (
    SELECT review_id, generate_subscripts(runs, 1)::INT AS word_no, unnest(runs) AS form
    FROM (
        SELECT *, regexp_extract_all(text, '[\pL\pM\pN]+') AS runs
        FROM ({{texts_without_punctuation}}))),
based AS (
    SELECT review_id, word_no, coalesce(replacement, form) AS word
    FROM written LEFT JOIN (FROM word_lists WHERE list_name = 'lemma') ON word = form)
SELECT review_id, word_no, word, score
FROM based JOIN food_reviews USING (review_id)
WHERE word NOT IN (SELECT word FROM word_lists WHERE list_name = 'stop_basic')
