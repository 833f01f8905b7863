-- Players with cleaned names, defaulted hand and skill, and a batting style.
SELECT player_sk, player_id,
       lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name,
       dob,
       COALESCE(batting_hand, 'unknown') AS batting_hand,
       COALESCE(bowling_skill, 'unknown') AS bowling_skill,
       country_name,
       CASE WHEN contains(COALESCE(batting_hand, 'unknown'), 'left') THEN 'Left-Handed' ELSE 'Right-Handed' END AS batting_style
FROM player
