-- Every match row with date parts, season win counts, host-country totals and flags.
WITH w AS (SELECT season_year, match_winner, COUNT(*) AS c FROM match_info GROUP BY 1, 2),
c AS (
  SELECT country_name, COUNT(match_id) AS t,
         COUNT(CASE WHEN match_winner = team1 THEN 1 END) AS c1,
         COUNT(CASE WHEN match_winner = team2 THEN 1 END) AS c2
  FROM match_info GROUP BY 1
)
SELECT m.*,
       CAST(year(m.match_date) AS INTEGER) AS year,
       CAST(month(m.match_date) AS INTEGER) AS month,
       CAST(day(m.match_date) AS INTEGER) AS day,
       CAST(w.c AS BIGINT) AS team_season_win_count,
       CAST(c.t AS BIGINT) AS total_matches,
       CAST(c.c1 AS BIGINT) AS country1_wins,
       CAST(c.c2 AS BIGINT) AS country2_wins,
       CASE WHEN m.win_margin > 100 THEN 'high'
            WHEN m.win_margin < 100 AND m.win_margin > 50 THEN 'medium' ELSE 'low' END AS margin_win_category,
       CASE WHEN m.toss_winner = m.match_winner THEN 'Yes' ELSE 'No' END AS toss_match_winner
FROM match_info m
LEFT JOIN w ON w.season_year = m.season_year AND w.match_winner = m.match_winner
LEFT JOIN c ON c.country_name = m.country_name
