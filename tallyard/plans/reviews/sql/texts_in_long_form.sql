WITH texts AS ({{cleaned_reviews}}),
pieces AS (
    SELECT review_id, generate_subscripts(runs, 1) AS place, unnest(runs) AS piece
    FROM (SELECT *, regexp_extract_all(clean_text, '[\pL'']+|[^\pL'']+') AS runs FROM texts)),
expanded AS (
    SELECT review_id, string_agg(coalesce(replacement, piece), '' ORDER BY place) AS long_form
    FROM pieces LEFT JOIN (FROM word_lists WHERE list_name = 'contraction') ON word = piece
    GROUP BY review_id)
SELECT review_id, coalesce(long_form, clean_text) AS text
FROM texts LEFT JOIN expanded USING (review_id)
