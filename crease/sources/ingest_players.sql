-- Player rows with a surrogate key and a player id, unchanged.
SELECT * FROM player WHERE player_sk IS NOT NULL AND player_id IS NOT NULL
