SELECT row_id,
    row_number() OVER (ORDER BY order_date, row_id) AS point_no,
    row_number() OVER (PARTITION BY category ORDER BY order_date, row_id) AS series_point_no,
    category, order_date, sales_amount, profit
FROM ({{dated_lines}})
WHERE order_date IS NOT NULL AND sales_amount IS NOT NULL AND category IS NOT NULL
