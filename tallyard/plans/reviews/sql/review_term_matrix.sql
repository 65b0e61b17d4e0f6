WITH counts AS ({{word_counts}}),
vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY sum(uses) DESC, word)::INT - 1 AS term_index
    FROM counts GROUP BY word),
sparse AS (
    SELECT review_id, list(term_index ORDER BY term_index) AS term_indexes,
        list(uses::INT ORDER BY term_index) AS term_counts
    FROM counts JOIN vocabulary USING (word) GROUP BY review_id)
SELECT *,
    [coalesce(term_counts[list_position(term_indexes, i)], 0) FOR i IN range(20)] AS leading_counts
FROM sparse
