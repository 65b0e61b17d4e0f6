SELECT review_id, word_count, clean_text FROM ({{cleaned_reviews}})
