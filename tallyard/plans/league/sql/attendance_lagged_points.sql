SELECT *, lag(season) OVER team AS lagged_season, lag(points) OVER team AS lagged_points
FROM ({{attendance_beside_points}})
WINDOW team AS (PARTITION BY team_name ORDER BY season)
