-- Reads the relation binned_values(series, value, bins) of the including query.
WITH layouts AS (
    SELECT series, min(value) AS low, max(value) AS high, if(low = high, 1, max(bins))::INT AS k
    FROM binned_values GROUP BY series),
counts AS (
    SELECT series,
        if(low = high, 1, least(1 + floor(k * (value - low) / (high - low)), k)) AS bin_no,
        count(*) AS frequency
    FROM binned_values JOIN layouts USING (series) GROUP BY ALL)
SELECT series, bin_no::INT AS bin_no,
    low + (high - low) * (bin_no - 1) / k AS bin_low,
    low + (high - low) * bin_no / k AS bin_high,
    coalesce(frequency, 0) AS frequency
FROM (SELECT *, unnest(generate_series(1, k)) AS bin_no FROM layouts)
LEFT JOIN counts USING (series, bin_no)
