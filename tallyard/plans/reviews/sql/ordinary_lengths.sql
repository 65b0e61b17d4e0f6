SELECT review_id, score, word_count FROM ({{cleaned_reviews}})
QUALIFY word_count <= avg(word_count) OVER () + 3 * coalesce(stddev_samp(word_count) OVER (), 0)
