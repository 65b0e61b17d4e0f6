FROM ({{shopper_roster}}) FULL JOIN ({{shopper_totals}}) USING (cust_id)
