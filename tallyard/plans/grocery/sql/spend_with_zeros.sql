SELECT cust_id, coalesce(COLUMNS('^purch_(.*)'), 0) AS "\1" FROM shopper_spend
