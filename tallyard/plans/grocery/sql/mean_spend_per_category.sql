SELECT avg(COLUMNS('^purch_(.*)')) AS "\1" FROM shopper_spend
