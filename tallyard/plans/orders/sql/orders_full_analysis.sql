(SELECT 'best_month' AS finding, strftime(month_start, '%Y-%m') AS label, total_sales AS amount
    FROM ({{monthly_totals}}) ORDER BY total_sales DESC, month_start LIMIT 1)
UNION ALL SELECT 'most_returned_category', category, return_rate
    FROM ({{return_rate_by_category}}) WHERE rank_no = 1
UNION ALL SELECT 'most_returned_technology', sub_category, return_rate
    FROM ({{technology_return_drilldown}}) WHERE rank_no = 1
UNION ALL SELECT 'top_region', sales_region, total_sales
    FROM ({{sales_by_region}}) WHERE rank_no = 1
UNION ALL SELECT 'top_segment', segment, total_profit
    FROM ({{profit_by_segment}}) WHERE rank_no = 1
UNION ALL SELECT 'top_' || place_kind, place, average_order_value
    FROM ({{average_order_value_by_place}}) WHERE rank_no = 1
UNION ALL SELECT 'consumer_profit', 'Consumer', coalesce(sum(profit), 0)
    FROM ({{order_line_model}}) WHERE segment = 'Consumer'
