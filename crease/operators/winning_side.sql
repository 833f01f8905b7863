-- Joined striker deliveries where the batter's team is the recorded winner.
SELECT b.*, lower(regexp_replace(p.player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name,
       pm.player_team, m.season_year, m.match_winner
FROM ball_by_ball b
JOIN player_match pm ON pm.match_id = b.match_id AND pm.player_id = b.striker
JOIN player p ON p.player_id = pm.player_id
JOIN match_info m ON m.match_id = b.match_id
WHERE b.wides = 0 AND b.noballs = 0 AND m.match_winner = pm.player_team
