SELECT season, team_name, goal_difference,
    row_number() OVER (ORDER BY goal_difference DESC NULLS LAST, season, team_name) AS sort_no
FROM ({{unified_standings}}) WHERE tier = 1
