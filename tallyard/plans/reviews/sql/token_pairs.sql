SELECT review_id, token AS token_1,
    lead(token) OVER (PARTITION BY review_id ORDER BY token_no) AS token_2
FROM ({{review_tokens}}) QUALIFY token_2 IS NOT NULL
