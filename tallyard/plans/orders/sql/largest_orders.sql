SELECT order_id, total_sales,
    row_number() OVER (ORDER BY total_sales DESC, order_id)::INT AS rank_no
FROM ({{order_totals}}) QUALIFY rank_no <= 10
