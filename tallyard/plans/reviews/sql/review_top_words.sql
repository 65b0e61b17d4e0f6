SELECT band, word, count(*) AS uses,
    rank() OVER (PARTITION BY band ORDER BY uses DESC)::INT AS rank_no
FROM ({{review_words}}) JOIN ({{band_members}}) USING (review_id)
GROUP BY band, word
QUALIFY 25 >= if(
    band = 'all', row_number() OVER (PARTITION BY band ORDER BY uses DESC, word), rank_no)
