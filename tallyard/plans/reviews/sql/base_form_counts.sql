SELECT coalesce(replacement, token) AS token, count(*) AS uses
FROM ({{review_tokens}}) LEFT JOIN (FROM word_lists WHERE list_name = 'lemma') ON word = token
GROUP BY 1
