SELECT * FROM ({{complete_lines}}) ORDER BY row_id LIMIT 5
