SELECT cust_id, 100 * COLUMNS(* EXCLUDE (cust_id)) FROM ({{diet_shares}})
