SELECT * EXCLUDE (row_no) REPLACE (
    if(age_no IS NULL, NULL, age_bins) AS age_bins,
    if(educ_no IS NULL, NULL, educ) AS educ,
    if(income_no IS NULL, NULL, income_level) AS income_level)
FROM (
    SELECT *,
        list_position(['18-29', '30-39', '40-49', '50-59', '60-69', '70+'], age_bins) AS age_no,
        list_position(
            ['N/A or no schooling', 'Less HS', 'HS', 'Some College', 'College', 'Grad School'],
            educ) AS educ_no,
        list_position(['low', 'lower-mid', 'upper-mid', 'high'], income_level) AS income_no
    FROM shopper_visits)
