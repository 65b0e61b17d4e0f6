SELECT * REPLACE (
    nullif(order_id, '') AS order_id, nullif(ship_mode, '') AS ship_mode,
    nullif(customer_id, '') AS customer_id, nullif(product_id, '') AS product_id,
    nullif(sub_category, '') AS sub_category, nullif(product_name, '') AS product_name,
    nullif(country, '') AS country, nullif(city, '') AS city,
    nullif(state_name, '') AS state_name, nullif(postal_code, '') AS postal_code)
FROM ({{selected_lines}})
