SELECT match_no, team_name, season, match_date, attendance,
    avg(attendance) OVER (PARTITION BY team_name, season) AS mean_attendance
FROM ({{top_tier_matches}})
