WITH boxed_values AS (SELECT measure AS facet, brand AS box, value FROM ({{habit_values}}))
SELECT facet AS measure, box AS brand, * EXCLUDE (facet, box, mean) FROM ({{box_statistics}})
