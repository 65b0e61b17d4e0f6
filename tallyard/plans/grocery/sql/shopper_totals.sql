SELECT cust_id, round(coalesce(sum(amount), 0), 6) AS total_spend
FROM ({{spend_in_long_form}}) GROUP BY cust_id
