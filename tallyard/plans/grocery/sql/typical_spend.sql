SELECT * FROM ({{spend_in_long_form}})
WINDOW w AS (PARTITION BY category)
QUALIFY abs(amount - avg(amount) OVER w) < stddev_samp(amount) OVER w
