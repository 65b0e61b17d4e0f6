-- Reads the relation chosen_lines of the including query.
SELECT *,
    '$' || format('{:,}', round_even(total_sales, 0)::BIGINT) AS sales_label,
    '$' || format('{:,}', round_even(total_profit, 0)::BIGINT) AS profit_label,
    coalesce(printf('%.1f%%', round_even(round(1000 * return_rate, 9), 0) / 10), '—') AS rate_label
FROM (
    SELECT count(*) AS line_count, min(order_date) AS first_date, max(order_date) AS last_date,
        round(coalesce(sum(sales_amount), 0), 6) AS total_sales,
        round(coalesce(sum(profit), 0), 6) AS total_profit,
        count(DISTINCT customer_id) AS customer_count,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT order_id) FILTER (returned_flag = 1) / nullif(order_count, 0) AS return_rate
    FROM chosen_lines)
