WITH shares AS (
    SELECT cust_id, category, coalesce(sum(amount), 0) / total_spend AS share
    FROM ({{spend_in_long_form}}) JOIN ({{shopper_totals}}) USING (cust_id)
    WHERE total_spend >= 0.005 GROUP BY cust_id, category, total_spend)
SELECT *, if(stddev_samp(share) OVER w >= 1e-12,
    (share - avg(share) OVER w) / stddev_samp(share) OVER w, 0) AS z
FROM shares WINDOW w AS (PARTITION BY category)
