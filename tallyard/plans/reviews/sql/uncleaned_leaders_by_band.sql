SELECT kind, band, term, count(*) AS uses,
    rank() OVER (PARTITION BY kind, band ORDER BY uses DESC)::INT AS rank_no
FROM ({{uncleaned_terms}}) JOIN ({{band_members}}) USING (review_id)
GROUP BY kind, band, term
QUALIFY 25 >= if(
    band = 'all', row_number() OVER (PARTITION BY kind, band ORDER BY uses DESC, term), rank_no)
