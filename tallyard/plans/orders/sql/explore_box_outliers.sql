WITH points AS (
    SELECT row_id, segment, sales_amount,
        quantile_cont(sales_amount, 0.25) OVER (PARTITION BY segment) AS q1,
        quantile_cont(sales_amount, 0.75) OVER (PARTITION BY segment) AS q3
    FROM ({{order_line_model}}) WHERE segment IS NOT NULL)
SELECT row_id, segment, sales_amount,
    q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
    if(sales_amount < fence_low, 'low', 'high') AS side
FROM points
WHERE sales_amount NOT BETWEEN fence_low - 1e-9 AND fence_high + 1e-9
