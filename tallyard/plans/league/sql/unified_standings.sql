SELECT standings.* REPLACE (variants.team_name AS team_name)
FROM league_standings AS standings
JOIN ({{team_name_variants}}) AS variants ON standings.team_name = listed_name
QUALIFY standing_no = min(standing_no) OVER (PARTITION BY variants.team_name, season)
