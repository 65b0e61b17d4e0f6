SELECT kind, term, count(*) AS uses,
    row_number() OVER (PARTITION BY kind ORDER BY uses DESC, term)::INT AS rank_no
FROM ({{uncleaned_terms}}) GROUP BY kind, term QUALIFY rank_no <= 25
