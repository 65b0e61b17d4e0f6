SELECT season, team_name, points, least(reached, reached - points) AS stack_low,
    greatest(reached, reached - points) AS stack_high
FROM (
    SELECT *, sum(points) OVER (PARTITION BY season, points < 0 ORDER BY team_name DESC)::BIGINT
        AS reached
    FROM ({{unified_standings}}) WHERE tier = 1 AND points IS NOT NULL)
