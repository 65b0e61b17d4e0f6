SELECT category, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT order_id) AS order_count
FROM order_lines WHERE category IS NOT NULL GROUP BY category
