-- Match rows with a surrogate key and a match id, unchanged.
SELECT * FROM match_info WHERE match_sk IS NOT NULL AND match_id IS NOT NULL
