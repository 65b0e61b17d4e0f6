WITH lines AS ({{order_line_model}}),
choices AS (
    SELECT DISTINCT facet, choice
    FROM lines UNPIVOT (choice FOR facet IN (segment, sales_region, category)))
SELECT facet, row_number() OVER (PARTITION BY facet ORDER BY choice)::INT AS choice_no, choice
FROM choices
UNION ALL SELECT 'order_date', 1, min(order_date)::VARCHAR FROM lines HAVING count(order_date) > 0
UNION ALL SELECT 'order_date', 2, max(order_date)::VARCHAR FROM lines HAVING count(order_date) > 0
