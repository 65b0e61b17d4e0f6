SELECT 13 AS category_count,
    (SELECT count(DISTINCT cust_id) FROM shopper_spend) AS customer_count,
    count(DISTINCT cust_id) AS visitor_count,
    count(DISTINCT cust_id) FILTER (cust_id IN (SELECT cust_id FROM shopper_spend))
        AS matched_count,
    count(*) AS visit_rows,
    count(DISTINCT floor(week_no)) AS week_count,
    (SELECT avg(total_spend) FROM ({{shopper_totals}})) AS mean_total_spend,
    (SELECT coalesce(list(category ORDER BY mean DESC, category)[:3], [])
        FROM ({{spend_summary_table}}) WHERE n > 0) AS top_categories
FROM shopper_visits
