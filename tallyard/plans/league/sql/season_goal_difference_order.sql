SELECT *, dense_rank() OVER (ORDER BY mean_goal_difference NULLS LAST, team_name) AS team_order
FROM (
    SELECT season, team_name, final_position, goal_difference,
        row_number() OVER (PARTITION BY season ORDER BY goal_difference NULLS LAST, team_name)
            AS season_order,
        sum(goal_difference) OVER team / count(goal_difference) OVER team AS mean_goal_difference
    FROM ({{unified_standings}}) WHERE tier = 1
    WINDOW team AS (PARTITION BY team_name))
