SELECT * FROM order_lines ANTI JOIN order_customers USING (customer_id)
