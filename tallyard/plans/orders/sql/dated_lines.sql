SELECT * REPLACE (
    CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
        THEN try_strptime(order_date, '%m/%d/%y')::DATE END AS order_date,
    CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
        THEN try_strptime(ship_date, '%m/%d/%y')::DATE END AS ship_date)
FROM order_lines
