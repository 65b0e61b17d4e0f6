SELECT ship_mode, sum(total_sales) AS "sum", avg(total_sales) AS "mean",
    median(total_sales) AS "median", count(total_sales) AS "count", max(total_sales) AS "max"
FROM ({{order_totals}}) WHERE ship_mode IS NOT NULL GROUP BY ship_mode
