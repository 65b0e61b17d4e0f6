WITH boxed_values AS (
    SELECT dimension AS facet, level AS box, total_spend AS value FROM ({{totals_by_level}}))
SELECT facet AS dimension, box AS level, * EXCLUDE (facet, box) FROM ({{box_statistics}})
