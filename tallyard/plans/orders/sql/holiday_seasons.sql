SELECT DISTINCT year(order_date)::INT AS "year",
    make_date(year(order_date), 10, 1) AS span_start,
    make_date(year(order_date), 12, 31) AS span_end
FROM ({{dated_lines}}) WHERE order_date IS NOT NULL
