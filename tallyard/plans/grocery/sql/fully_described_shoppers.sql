FROM ({{shopper_roster}})
WHERE COLUMNS('^(age_bins|gender|educ|income_level|density_cat)$') IS NOT NULL
