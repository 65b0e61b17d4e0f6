WITH boxed_values AS (
    SELECT 'length' AS facet, score AS box, word_count AS value FROM ({{ordinary_lengths}}))
SELECT box AS score, * EXCLUDE (facet, box, mean) FROM ({{box_statistics}})
