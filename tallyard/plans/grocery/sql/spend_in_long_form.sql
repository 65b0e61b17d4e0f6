SELECT cust_id, name[7:] AS category, amount
FROM shopper_spend UNPIVOT INCLUDE NULLS (amount FOR name IN (COLUMNS('^purch_')))
