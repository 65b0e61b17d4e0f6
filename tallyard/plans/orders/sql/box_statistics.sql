-- Reads the relation boxed_values(facet, box, value) of the including query.
WITH quartiles AS (
    SELECT facet, box, quantile_cont(value::DOUBLE, 0.25) AS q1, median(value::DOUBLE) AS median,
        quantile_cont(value::DOUBLE, 0.75) AS q3
    FROM boxed_values GROUP BY ALL),
judged AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM boxed_values JOIN quartiles USING (facet, box) WHERE value IS NOT NULL)
SELECT facet, box, avg(value) AS mean, count(*) AS n, q1, median, q3,
    min(value::DOUBLE) FILTER (inside) AS whisker_low,
    max(value::DOUBLE) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM judged GROUP BY ALL
