WITH boxed_values AS (SELECT 'profit' AS facet, category AS box, profit AS value FROM order_lines)
SELECT box AS category, * EXCLUDE (facet, box, mean) FROM ({{box_statistics}})
