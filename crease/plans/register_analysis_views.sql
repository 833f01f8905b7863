-- Rows and columns of the five analysis views.
SELECT 'ball_by_ball' AS view_name, CAST(COUNT(*) AS BIGINT) AS "rows", 50 AS columns
FROM ball_by_ball WHERE wides = 0 AND noballs = 0
UNION ALL SELECT 'match', CAST(COUNT(*) AS BIGINT), 26 FROM match_info
UNION ALL SELECT 'player', CAST(COUNT(*) AS BIGINT), 8 FROM player
UNION ALL SELECT 'player_match', CAST(COUNT(*) AS BIGINT), 28 FROM player_match
UNION ALL SELECT 'team', CAST(COUNT(*) AS BIGINT), 3 FROM team
