SELECT match_no, season, team_name, match_name, attendance
FROM ({{top_tier_matches}}) WHERE season <> '2020-2021'
