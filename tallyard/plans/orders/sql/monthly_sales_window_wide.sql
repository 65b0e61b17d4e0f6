SELECT date_trunc('month', order_date)::DATE AS month_start,
    round(sum(coalesce(sales_amount, 0)) FILTER (category = 'Furnishing'), 6) AS furnishing,
    round(sum(coalesce(sales_amount, 0)) FILTER (category = 'Stationery'), 6) AS stationery,
    round(sum(coalesce(sales_amount, 0)) FILTER (category = 'Technology'), 6) AS technology
FROM ({{focus_months_lines}})
WHERE category IN ('Furnishing', 'Stationery', 'Technology')
GROUP BY month_start
