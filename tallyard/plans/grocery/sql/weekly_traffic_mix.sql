SELECT dimension, week_no, level, count(*) AS visit_rows,
    visit_rows / sum(visit_rows) OVER (PARTITION BY dimension, week_no) AS share
FROM ({{tidy_visits}}) UNPIVOT INCLUDE NULLS (
    level FOR dimension IN (brand, gender, age_bins, educ, income_level, density_cat))
GROUP BY dimension, week_no, level
