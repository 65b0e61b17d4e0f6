WITH binned_values AS (
    SELECT *, ceil(log2(count(*) OVER (PARTITION BY series))) + 1 AS bins
    FROM (
        SELECT 'rule' AS series, compound AS value FROM ({{review_rule_sentiment}})
        UNION ALL SELECT 'lexicon', weight FROM ({{polar_words}}))
    WHERE value IS NOT NULL)
SELECT series AS method, bin_no, round(bin_low, 9) AS bin_low, round(bin_high, 9) AS bin_high,
    frequency
FROM ({{equal_bins}})
