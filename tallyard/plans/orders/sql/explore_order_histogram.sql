WITH binned_values AS (
    SELECT 'orders' AS series, coalesce(sum(sales_amount), 0) AS value, 30 AS bins
    FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT bin_no, bin_low, bin_high, frequency AS order_count FROM ({{equal_bins}})
