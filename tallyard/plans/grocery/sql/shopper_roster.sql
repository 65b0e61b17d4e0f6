SELECT DISTINCT * EXCLUDE (week_no, store_choice) FROM ({{tidy_visits}})
