-- Roster rows with derived columns, years counted from the end of 2025.
SELECT *,
       CAST(2025 - season_year AS INTEGER) AS years_since_debut,
       CAST(CASE WHEN country_name != 'India' THEN 1 ELSE 0 END AS INTEGER) AS is_international,
       CASE WHEN age_as_on_match < 25 THEN 'Young'
            WHEN age_as_on_match >= 25 AND age_as_on_match <= 30 THEN 'Prime' ELSE 'Veteran' END AS age_group,
       CASE WHEN isplayers_team_won THEN 'Won' ELSE 'Lost' END AS win_flag,
       CASE WHEN is_manofthematch AND isplayers_team_won THEN 'MoM & Won'
            WHEN is_manofthematch AND NOT isplayers_team_won THEN 'MoM & Lost' ELSE 'Not MoM' END AS mom_win_combo,
       concat_ws('-',
                 CASE WHEN contains(batting_hand, 'Right') THEN 'Right' ELSE 'Left' END,
                 CASE WHEN contains(bowling_skill, 'right-arm') THEN 'Right'
                      WHEN contains(bowling_skill, 'Left') THEN 'Left' ELSE 'None' END) AS handedness
FROM player_match
