WITH figures AS (
    SELECT product_name, coalesce(sum(sales_amount), 0) AS "sum", avg(sales_amount) AS "mean",
        median(sales_amount) AS "median", count(sales_amount)::DOUBLE AS "count"
    FROM order_lines WHERE product_name IS NOT NULL GROUP BY product_name)
SELECT aggregation,
    row_number() OVER (
        PARTITION BY aggregation ORDER BY round(amount, 6) DESC NULLS LAST, product_name
    )::INT AS rank_no,
    product_name, amount
FROM figures UNPIVOT INCLUDE NULLS (amount FOR aggregation IN ("sum", "mean", "median", "count"))
QUALIFY rank_no <= 25
