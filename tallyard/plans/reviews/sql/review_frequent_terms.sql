SELECT band, word, count(*) AS uses, count(DISTINCT review_id) AS reviews
FROM ({{review_words}}) JOIN ({{band_members}}) USING (review_id)
GROUP BY band, word
HAVING uses >= CASE band WHEN 'all' THEN 1000 WHEN 'high' THEN 500 ELSE 300 END
