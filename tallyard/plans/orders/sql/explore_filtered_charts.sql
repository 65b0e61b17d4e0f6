WITH chosen AS ({{selected_lines}}),
charted AS (
    SELECT 'line' AS grain, city, ship_mode, sales_amount AS value FROM chosen WHERE value IS NOT NULL
    UNION ALL
    SELECT 'order', arg_min(city, row_id), arg_min(ship_mode, row_id),
        round(coalesce(sum(sales_amount), 0), 6)
    FROM chosen WHERE order_id IS NOT NULL GROUP BY order_id),
binned_values AS (SELECT grain AS series, value, 30 AS bins FROM charted),
boxed_values AS (SELECT grain AS facet, ship_mode AS box, value FROM charted)
SELECT grain, 'bar' AS chart,
    (row_number() OVER (PARTITION BY grain ORDER BY round(sum(value), 6) DESC, city))::INT AS mark_no,
    city AS label, count(*) AS n, NULL::DOUBLE AS low, sum(value) AS amount, NULL::DOUBLE AS high
FROM charted WHERE city IS NOT NULL GROUP BY grain, city QUALIFY mark_no <= 25
UNION ALL
SELECT series, 'histogram', bin_no, NULL, frequency, bin_low, NULL, bin_high FROM ({{equal_bins}})
UNION ALL
SELECT facet, 'box', (row_number() OVER (PARTITION BY facet ORDER BY box))::INT, box, n, q1, median, q3
FROM ({{box_statistics}})
