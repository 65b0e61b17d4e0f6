SELECT DISTINCT team_name AS listed_name,
    listed_name.replace('Women', '').replace('Ladies', '').replace('Belles', '')
        .trim(E' \t\n\r\f' || chr(11)) AS team_name
FROM league_standings
