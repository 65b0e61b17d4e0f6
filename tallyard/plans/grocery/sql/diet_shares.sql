SELECT cust_id, coalesce(sum(COLUMNS('^purch_(.*)')), 0) / total_spend AS "\1"
FROM shopper_spend JOIN ({{shopper_totals}}) USING (cust_id)
WHERE total_spend >= 0.005 GROUP BY cust_id, total_spend
