-- The row with the largest surrogate key per match id.
SELECT * FROM match_info QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY match_sk DESC) = 1
