-- Players with cleaned names.
SELECT * REPLACE (lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name) FROM player
