SELECT order_id,
    arg_min(customer_id, row_id) AS customer_id, arg_min(segment, row_id) AS segment,
    arg_min(sales_region, row_id) AS sales_region, arg_min(city, row_id) AS city,
    arg_min(state_name, row_id) AS state_name, arg_min(ship_mode, row_id) AS ship_mode,
    arg_min(order_date, row_id) AS order_date, arg_min(ship_date, row_id) AS ship_date,
    round(coalesce(sum(sales_amount), 0), 6) AS total_sales,
    round(coalesce(sum(profit), 0), 6) AS total_profit,
    count(*) AS line_count,
    max(returned_flag) AS returned_flag
FROM ({{order_line_model}})
WHERE order_id IS NOT NULL
GROUP BY order_id
