SELECT segment, count(*) AS line_count, round(coalesce(sum(profit), 0), 6) AS total_profit,
    row_number() OVER (ORDER BY total_profit DESC, segment)::INT AS rank_no
FROM ({{order_line_model}}) WHERE segment IS NOT NULL GROUP BY segment
