SELECT category, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (returned_flag = 1) AS returned_orders,
    returned_orders / order_count AS return_rate,
    row_number() OVER (ORDER BY return_rate DESC, category)::INT AS rank_no
FROM ({{order_line_model}})
WHERE order_id IS NOT NULL AND category IS NOT NULL
GROUP BY category
