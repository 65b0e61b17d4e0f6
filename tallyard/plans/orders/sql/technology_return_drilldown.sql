SELECT sub_category, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (returned_flag = 1) AS returned_orders,
    returned_orders / order_count AS return_rate,
    printf('%.1f%%', round_even(1000 * returned_orders / order_count, 0) / 10) AS rate_label,
    row_number() OVER (ORDER BY return_rate DESC, sub_category)::INT AS rank_no
FROM ({{order_line_model}})
WHERE category = 'Technology' AND order_id IS NOT NULL AND sub_category IS NOT NULL
GROUP BY sub_category
