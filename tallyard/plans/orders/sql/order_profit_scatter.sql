SELECT order_id, segment, total_sales, total_profit, customer_id, sales_region
FROM ({{order_totals}})
