WITH counts AS ({{word_counts}}),
weighted AS (
    SELECT *, uses / sum(uses) OVER (PARTITION BY review_id) AS tf,
        ln((SELECT count(DISTINCT review_id) FROM counts) / count(*) OVER (PARTITION BY word))
            AS idf
    FROM counts)
SELECT *, tf * idf AS tf_idf FROM weighted
