SELECT coalesce(sum(profit), 0) AS total_profit, avg(sales_amount) AS mean_line_sales
FROM ({{order_line_model}}) WHERE segment = 'Consumer'
