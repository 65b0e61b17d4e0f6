WITH decoded AS (
    SELECT line_no, trim(
        coalesce(try(decode(raw_line)), array_to_string(
            [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(raw_line), '..')], '')),
        E' \t\n\r\f' || chr(11)) AS line
    FROM review_dump),
keyed AS (
    SELECT line_no, nullif(regexp_extract(line, '^((?:product|review)/\w+):', 1), '') AS key,
        regexp_replace(line, '^(product|review)/\w+:', '') AS text
    FROM decoded WHERE line <> ''),
placed AS (
    SELECT *, count(*) FILTER (key = 'product/productId') OVER (ORDER BY line_no) AS review_id,
        count(key) OVER (ORDER BY line_no) AS field_no
    FROM keyed),
fields AS (
    SELECT review_id, min(line_no) AS opened_at, max(key) AS key,
        trim(string_agg(text, ' ' ORDER BY line_no), E' \t\n\r\f' || chr(11)) AS value
    FROM placed WHERE review_id > 0 GROUP BY review_id, field_no)
SELECT review_id, min(opened_at) AS first_line_no,
    nullif(arg_min(value, opened_at) FILTER (key = 'product/productId'), 'NULL') AS product_id,
    nullif(arg_min(value, opened_at) FILTER (key = 'review/userId'), 'NULL') AS user_id,
    nullif(arg_min(value, opened_at) FILTER (key = 'review/score'), 'NULL') AS score,
    nullif(arg_min(value, opened_at) FILTER (key = 'review/text'), 'NULL') AS review_text
FROM fields GROUP BY review_id
