SELECT cust_id, dimension, level, total_spend, total_spend / nullif(known, 0) AS average_spend
FROM ({{totals_by_level}})
JOIN (SELECT cust_id, count(amount) AS known FROM ({{spend_in_long_form}}) GROUP BY cust_id)
USING (cust_id)
