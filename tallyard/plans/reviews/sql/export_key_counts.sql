SELECT nullif(regexp_extract(
    raw_line::VARCHAR, '^(?: |\\x0[9ABCD])*((?:product|review)/\w+):', 1), '') AS key,
    count(*) AS lines
FROM review_dump GROUP BY key
