SELECT review_id, token_no, token FROM ({{review_tokens}})
WHERE token NOT IN (SELECT word FROM word_lists WHERE list_name = 'stop_wide')
