SELECT review_id, 'word' AS kind, token AS term FROM ({{review_tokens}})
UNION ALL SELECT review_id, 'bigram', token_1 || ' ' || token_2 FROM ({{token_pairs}})
