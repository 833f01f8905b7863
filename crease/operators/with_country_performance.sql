-- Match rows with the host country's totals (NULL country joins nothing).
WITH c AS (
  SELECT country_name, COUNT(match_id) AS t,
         COUNT(CASE WHEN match_winner = team1 THEN 1 END) AS c1,
         COUNT(CASE WHEN match_winner = team2 THEN 1 END) AS c2
  FROM match_info GROUP BY 1
)
SELECT m.country_name, m.* EXCLUDE (country_name),
       CAST(c.t AS BIGINT) AS total_matches, CAST(c.c1 AS BIGINT) AS country1_wins, CAST(c.c2 AS BIGINT) AS country2_wins
FROM match_info m LEFT JOIN c ON c.country_name = m.country_name
