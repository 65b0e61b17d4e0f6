WITH lefts AS (
    SELECT 'customers' AS link, customer_id AS key FROM order_lines
    UNION ALL SELECT 'returns', order_id FROM order_lines),
rights AS (
    SELECT 'customers' AS link, customer_id AS key FROM order_customers
    UNION ALL SELECT 'returns', order_id FROM order_returns)
SELECT name AS link,
    (SELECT count(*) FROM lefts WHERE link = name) AS left_rows,
    (SELECT count(*) FROM rights WHERE link = name) AS right_rows,
    (SELECT count(DISTINCT key) FROM lefts WHERE link = name) AS left_keys,
    (SELECT count(DISTINCT key) FROM rights WHERE link = name) AS right_keys,
    (SELECT count(key) FROM (SELECT link, key FROM rights GROUP BY ALL HAVING count(*) > 1)
        WHERE link = name) AS repeated_right_keys,
    (SELECT count(*) FROM lefts ANTI JOIN rights USING (link, key)
        WHERE link = name) AS unmatched_left_rows,
    (SELECT count(DISTINCT key) FROM rights ANTI JOIN lefts USING (link, key)
        WHERE link = name) AS unmatched_right_keys,
    (SELECT count(*) FROM lefts LEFT JOIN rights USING (link, key)
        WHERE link = name) AS joined_rows
FROM (VALUES ('customers'), ('returns')) AS links(name)
