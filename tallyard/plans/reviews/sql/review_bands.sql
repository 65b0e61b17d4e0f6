SELECT review_id, score, band FROM ({{cleaned_reviews}})
