WITH roles AS (
    SELECT word, max(weight) FILTER (list_name = 'valence') AS valence,
        if(valence IS NULL, max(weight) FILTER (list_name = 'booster'), NULL) AS boost,
        valence IS NULL AND bool_or(list_name = 'negator') AS negates
    FROM word_lists GROUP BY word),
texts AS (
    SELECT review_id,
        [regexp_replace(chunk, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
            FOR chunk IN regexp_split_to_array(clean_text, '[[:space:]]+')
            IF regexp_matches(chunk, '[^[:punct:]]')] AS tokens,
        len(regexp_extract_all(clean_text, '!')) AS bangs,
        len(regexp_extract_all(clean_text, '\?')) AS questions
    FROM ({{cleaned_reviews}}) WHERE clean_text IS NOT NULL),
tokens AS (
    SELECT review_id, place, first_but, valence, coalesce(boost, 0) AS boost,
        if(negates, -0.74, 1)::DOUBLE AS factor
    FROM (
        SELECT review_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS word,
            list_position(tokens, 'but') AS first_but
        FROM texts)
    LEFT JOIN roles USING (word)),
context AS (
    SELECT *, lag(boost, 1, 0) OVER w AS b1, lag(factor, 1, 1) OVER w AS f1,
        lag(boost, 2, 0) OVER w * 0.95 AS b2, lag(factor, 2, 1) OVER w AS f2,
        lag(boost, 3, 0) OVER w * 0.9 AS b3, lag(factor, 3, 1) OVER w AS f3
    FROM tokens WINDOW w AS (PARTITION BY review_id ORDER BY place)),
valued AS (
    SELECT review_id, (valence + if(valence < 0, -b1, b1)) * f1 AS v1,
        (v1 + if(v1 < 0, -b2, b2)) * f2 AS v2, (v2 + if(v2 < 0, -b3, b3)) * f3 AS v3,
        coalesce(v3, 0)
            * CASE WHEN place < first_but THEN 0.5 WHEN place > first_but THEN 1.5 ELSE 1 END AS v
    FROM context)
SELECT review_id,
    0.292 * least(bangs, 4)::DOUBLE
        + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END
        AS emphasis,
    coalesce(sum(v), 0) AS total,
    coalesce(sum(v + 1) FILTER (v > 0), 0) AS up,
    coalesce(sum(1 - v) FILTER (v < 0), 0) AS down,
    count(*) FILTER (v = 0) AS flat
FROM texts LEFT JOIN valued USING (review_id) GROUP BY ALL
