SELECT review_id, regexp_replace(text, '[\pP\pS]', '', 'g') AS text FROM ({{texts_in_long_form}})
