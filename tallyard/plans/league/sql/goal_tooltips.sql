SELECT season, team_name,
    team_name || ': ' || coalesce(goals_for::VARCHAR, 'NA') || ' scored, '
        || coalesce(goals_against::VARCHAR, 'NA') || ' conceded' AS label
FROM ({{unified_standings}}) WHERE tier = 1
