SELECT date_trunc('month', order_date)::DATE AS month_start, sales_region, category,
    count(*) AS line_count, round(coalesce(sum(sales_amount), 0), 6) AS total_sales,
    round(coalesce(sum(profit), 0), 6) AS total_profit
FROM ({{order_line_model}})
WHERE order_date IS NOT NULL AND sales_region IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
