SELECT 'order_date' AS column_name, stored.order_date AS date_text, count(*) AS line_count
FROM order_lines AS stored JOIN ({{dated_lines}}) AS dated USING (row_id)
WHERE stored.order_date IS NOT NULL AND dated.order_date IS NULL GROUP BY ALL
UNION ALL
SELECT 'ship_date', stored.ship_date, count(*)
FROM order_lines AS stored JOIN ({{dated_lines}}) AS dated USING (row_id)
WHERE stored.ship_date IS NOT NULL AND dated.ship_date IS NULL GROUP BY ALL
