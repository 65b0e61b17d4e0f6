SELECT team_name, season, mean_attendance, points
FROM (
    SELECT team_name, season, avg(attendance) AS mean_attendance
    FROM ({{top_tier_matches}}) GROUP BY ALL)
LEFT JOIN ({{unified_standings}}) USING (team_name, season)
