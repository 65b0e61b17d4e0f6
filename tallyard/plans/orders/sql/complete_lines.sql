SELECT * FROM ({{order_line_model}})
WHERE order_date IS NOT NULL AND segment IS NOT NULL
    AND sales_region IS NOT NULL AND category IS NOT NULL
