SELECT row_id, sales_amount, quantity, discount, profit, returned_flag FROM ({{order_line_model}})
