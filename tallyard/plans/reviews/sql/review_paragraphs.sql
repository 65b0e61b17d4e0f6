SELECT review_id, trim(part, E' \t\n\r\f' || chr(11)) AS review_text, paragraph_no
FROM (
    SELECT review_id, unnest(parts) AS part, generate_subscripts(parts, 1)::INT AS paragraph_no
    FROM (
        SELECT *, regexp_split_to_array(review_text, '(?i)<br ?/?>|\n') AS parts
        FROM food_reviews))
WHERE review_text <> ''
