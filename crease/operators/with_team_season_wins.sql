-- Match rows with the winner's season win count (NULL keys join nothing).
WITH w AS (SELECT season_year, match_winner, COUNT(*) AS c FROM match_info GROUP BY 1, 2)
SELECT m.season_year, m.match_winner, m.* EXCLUDE (season_year, match_winner),
       CAST(w.c AS BIGINT) AS team_season_win_count
FROM match_info m LEFT JOIN w ON w.season_year = m.season_year AND w.match_winner = m.match_winner
