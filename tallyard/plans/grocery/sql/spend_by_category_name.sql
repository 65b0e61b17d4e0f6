SELECT cust_id, COLUMNS('^purch_(.*)') AS "\1" FROM shopper_spend
