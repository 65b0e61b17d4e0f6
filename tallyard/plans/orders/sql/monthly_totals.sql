SELECT date_trunc('month', order_date)::DATE AS month_start,
    round(coalesce(sum(sales_amount), 0), 6) AS total_sales
FROM ({{dated_lines}}) WHERE order_date IS NOT NULL GROUP BY month_start
