WITH described_values AS (
    SELECT popularity AS measure, try_cast(score AS DOUBLE) AS value FROM ({{review_popularity}})
    WHERE score IN ('1.0', '2.0', '3.0', '4.0', '5.0'))
SELECT measure AS popularity, * EXCLUDE (measure) FROM ({{descriptive_statistics}})
