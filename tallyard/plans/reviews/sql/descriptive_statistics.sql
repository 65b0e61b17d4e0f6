-- Reads the relation described_values(measure, value) of the including query.
SELECT measure, n, mean, sd, median(value) AS median,
    avg(value) FILTER (place > n // 10 AND place <= n - n // 10) AS trimmed_mean,
    1.4826 * mad(value) AS mad, min(value) AS min_value, max(value) AS max_value,
    max(value) - min(value) AS value_range,
    avg(pow(value - mean, 3)) / pow(nullif(sd, 0), 3) AS skew,
    avg(pow(value - mean, 4)) / pow(nullif(sd, 0), 4) - 3 AS kurtosis,
    sd / sqrt(n) AS se
FROM (
    SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value) AS place
    FROM described_values)
JOIN (
    SELECT measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd
    FROM described_values GROUP BY measure) USING (measure)
GROUP BY measure, n, mean, sd
