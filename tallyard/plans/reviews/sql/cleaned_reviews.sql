-- DuckDB lower-cases letter by letter, so the dotted I and the final sigma are seen to first.
SELECT *,
    CASE WHEN score = '5.0' THEN 'high' WHEN score IN ('1.0', '2.0') THEN 'low' END AS band,
    len(regexp_extract_all(review_text, '[\pL\pM\p{Nd}_]+')) AS word_count,
    review_text
        .replace('İ', 'i' || chr(775))
        .regexp_replace('(\pL)Σ(\PL|$)', '\1ς\2', 'g')
        .lower()
        .trim(E' \t\r\n')
        .regexp_replace('[0-9]+([.,][0-9]+)*', '', 'g')
        .regexp_replace('<[^>]*>', '', 'g') AS clean_text
FROM food_reviews
