WITH binned AS (
    SELECT *, least(4, coalesce(floor(5 * (sentiment - min(sentiment) OVER w)
        / nullif(max(sentiment) OVER w - min(sentiment) OVER w, 0)), 0)) AS bin
    FROM ({{sentiments}}) WINDOW w AS (PARTITION BY method))
SELECT method, count(*) - count(sentiment) AS missing_count,
    count(sentiment) / count(*) AS complete_rate, avg(sentiment) AS mean,
    stddev_samp(sentiment) AS sd, min(sentiment) AS p0, quantile_cont(sentiment, 0.25) AS p25,
    median(sentiment) AS p50, quantile_cont(sentiment, 0.75) AS p75, max(sentiment) AS p100,
    if(mean IS NULL, NULL, [
        count(sentiment) FILTER (bin = 0), count(sentiment) FILTER (bin = 1),
        count(sentiment) FILTER (bin = 2), count(sentiment) FILTER (bin = 3),
        count(sentiment) FILTER (bin = 4)]) AS histogram
FROM binned GROUP BY method
