SELECT order_year, segment, sales_region, category,
    round(coalesce(sum(sales_amount), 0), 6) AS total_sales,
    round(coalesce(sum(profit), 0), 6) AS total_profit,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (returned_flag = 1) / nullif(order_count, 0) AS return_rate
FROM (SELECT *, year(order_date)::INT AS order_year FROM ({{complete_lines}}))
GROUP BY CUBE (order_year, segment, sales_region, category)
HAVING count(*) > 0
