SELECT review_id, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token, score
FROM (
    SELECT *, regexp_extract_all(clean_text, '[\pL\pM\pN_]+([''’.][\pL\pM\pN_]+)*') AS tokens
    FROM ({{cleaned_reviews}}))
