SELECT DISTINCT cust_id, brand, measure, value
FROM shopper_visits UNPIVOT (value FOR measure IN (visits, kids)) WHERE brand IS NOT NULL
