SELECT season, league_name, team_name, final_position FROM ({{unified_standings}}) WHERE tier = 1
