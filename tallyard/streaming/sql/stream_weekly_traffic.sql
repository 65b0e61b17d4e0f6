SELECT floor(week_no)::BIGINT AS whole_week, brand, count(*) AS visit_rows,
    count(DISTINCT (cust_id, week_no)) AS distinct_visits, count(DISTINCT cust_id) AS shoppers
FROM shopper_visits WHERE week_no IS NOT NULL AND brand IS NOT NULL GROUP BY ALL
