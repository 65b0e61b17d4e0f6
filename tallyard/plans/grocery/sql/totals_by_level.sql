SELECT DISTINCT cust_id, dimension, level, total_spend
FROM ({{tidy_visits}}) UNPIVOT (level FOR dimension IN (income_level, gender, age_bins, educ))
JOIN ({{shopper_totals}}) USING (cust_id)
