SELECT team_name, season, count(*) AS matches, count(attendance) AS counted_matches,
    avg(attendance) AS mean_attendance,
    round_even(100 * sum(attendance) / count(attendance), 0) / 100 AS rounded_attendance,
    'Team: ' || team_name || ' <br>Average attendance: '
        || coalesce(regexp_replace(printf('%.2f', rounded_attendance), '\.?0{1,2}$', ''), 'NA')
        AS label
FROM ({{top_tier_matches}}) WHERE season <> '2020-2021' GROUP BY team_name, season
