-- Roster rows with a match id and a player id, unchanged.
SELECT * FROM player_match WHERE match_id IS NOT NULL AND player_id IS NOT NULL
