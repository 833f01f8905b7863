-- Players with missing hand and skill set to unknown.
SELECT * REPLACE (COALESCE(batting_hand, 'unknown') AS batting_hand, COALESCE(bowling_skill, 'unknown') AS bowling_skill)
FROM player
