SELECT band, bigram, count(*) AS uses,
    rank() OVER (PARTITION BY band ORDER BY uses DESC)::INT AS rank_no
FROM ({{content_bigrams}}) JOIN ({{band_members}}) USING (review_id)
GROUP BY band, bigram
QUALIFY 25 >= if(
    band = 'all', row_number() OVER (PARTITION BY band ORDER BY uses DESC, bigram), rank_no)
