SELECT DISTINCT order_id, returned_flag FROM ({{order_line_model}}) WHERE order_id IS NOT NULL
