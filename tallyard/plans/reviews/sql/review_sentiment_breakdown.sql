SELECT review_id, unnest(['negative', 'neutral', 'positive']) AS sentiment,
    unnest([1, 2, 3]) AS sentiment_no, unnest([n, flat, p]) / (n + flat + p) AS proportion
FROM (
    SELECT review_id, flat, up + if(up > down + 1e-9, emphasis, 0) AS p,
        down + if(down > up + 1e-9, emphasis, 0) AS n
    FROM ({{rule_sums}}))
WHERE n + flat + p > 0
