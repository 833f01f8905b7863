-- The row with the largest surrogate key per player id.
SELECT * FROM player QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY player_sk DESC) = 1
