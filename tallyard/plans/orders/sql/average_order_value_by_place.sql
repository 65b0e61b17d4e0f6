WITH orders AS (
    SELECT order_id, city, state_name AS state, coalesce(sum(sales_amount), 0) AS total
    FROM ({{order_line_model}})
    WHERE order_id IS NOT NULL AND city IS NOT NULL AND state_name IS NOT NULL
    GROUP BY ALL)
SELECT place_kind, place, count(*) AS order_count, avg(total) AS average_order_value,
    row_number() OVER (
        PARTITION BY place_kind ORDER BY round(average_order_value, 6) DESC, place
    )::INT AS rank_no
FROM orders UNPIVOT (place FOR place_kind IN (city, state))
GROUP BY place_kind, place
