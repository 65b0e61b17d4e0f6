SELECT lines.*,
    coalesce(order_id IN (SELECT order_id FROM order_returns), false)::INT AS returned_flag,
    customers.* EXCLUDE (customer_id)
FROM ({{dated_lines}}) AS lines
LEFT JOIN (SELECT DISTINCT * FROM order_customers) AS customers USING (customer_id)
