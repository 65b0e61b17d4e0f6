WITH measures AS ({{review_measures}}),
binned_values AS (
    SELECT measure AS series, value, 100 AS bins FROM measures WHERE measure = 'word_count')
SELECT measure, floor(value / width)::BIGINT AS bin_no, (bin_no * width)::DOUBLE AS bin_low,
    ((bin_no + 1) * width)::DOUBLE AS bin_high, count(*) AS frequency
FROM measures
JOIN (VALUES ('reviews_per_product', 5), ('reviews_per_user', 1)) AS widths(measure, width)
    USING (measure)
GROUP BY measure, bin_no, width
UNION ALL
SELECT series, bin_no - 1, bin_low, bin_high, frequency FROM ({{equal_bins}}) WHERE frequency > 0
