SELECT row_id, customer_id, sales_amount, sales_region FROM ({{order_line_model}})
