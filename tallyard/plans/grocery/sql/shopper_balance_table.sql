WITH roster AS ({{shopper_roster}})
SELECT variable, '' AS level, count(value) AS n, NULL::DOUBLE AS "percent", avg(value) AS mean,
    stddev_samp(value) AS sd
FROM roster UNPIVOT INCLUDE NULLS (value FOR variable IN (visits, kids, store1_dist, store1_rtg))
GROUP BY variable
UNION ALL
SELECT variable, level, count(*), 100 * count(*) / (SELECT count(*) FROM roster), NULL, NULL
FROM roster UNPIVOT (level FOR variable IN (age_bins, gender, educ, income_level, density_cat))
GROUP BY variable, level
