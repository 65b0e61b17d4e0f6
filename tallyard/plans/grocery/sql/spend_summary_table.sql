SELECT category, count(amount) AS n, count(*) - n AS missing_count, avg(amount) AS mean,
    stddev_samp(amount) AS sd, min(amount) AS min_spend, max(amount) AS max_spend,
    '[' || regexp_replace(printf('%.2f', min_spend), '\.?0{1,2}$', '')
        || '-' || regexp_replace(printf('%.2f', max_spend), '\.?0{1,2}$', '') || ']' AS range_label
FROM ({{spend_in_long_form}}) GROUP BY category
