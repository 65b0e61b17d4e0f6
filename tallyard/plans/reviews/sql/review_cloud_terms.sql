SELECT term, count(*) AS uses, uses / max(uses) OVER () AS weight
FROM (
    SELECT unnest(regexp_extract_all(
        regexp_replace(clean_text, '[\pP\pS]', '', 'g'), '[\pL\pM\pN]+')) AS term
    FROM ({{cleaned_reviews}}))
WHERE length(term) >= 3
    AND term NOT IN (SELECT word FROM word_lists WHERE list_name = 'stop_basic')
GROUP BY term HAVING uses >= 500
