-- Points, net run rate and position of each team in each season.
WITH current AS (SELECT match_id, max_by(m, match_sk) AS m FROM match_info m GROUP BY match_id),
c AS (SELECT match_id, m.season_year AS season_year, lower(trim(m.team1)) AS a, lower(trim(m.team2)) AS b, lower(trim(m.match_winner)) AS winner FROM current),
results AS (SELECT season_year, a AS team, winner FROM c UNION ALL SELECT season_year, b, winner FROM c),
standing AS (
  SELECT season_year, team_name, lower(trim(team_name)) AS team, count(*) AS played,
         2 * count(*) FILTER (WHERE winner = team) + count(*) FILTER (WHERE winner IS NULL) AS points
  FROM results JOIN team ON team = lower(trim(team_name)) WHERE season_year IS NOT NULL GROUP BY ALL
),
d AS (SELECT DISTINCT * FROM ball_by_ball WHERE innings_no IN (1, 2)),
lost AS (
  SELECT match_id, innings_no, count(*) AS wickets
  FROM (SELECT DISTINCT match_id, innings_no, over_id, ball_id, player_out FROM d WHERE player_out IS NOT NULL AND out_type IS DISTINCT FROM 'retired hurt')
  GROUP BY ALL
),
innings AS (
  SELECT match_id, innings_no, lower(trim(team_batting)) AS batting, lower(trim(team_bowling)) AS bowling,
         sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) AS runs, count(*) FILTER (WHERE wides = 0 AND noballs = 0) AS legal
  FROM d GROUP BY ALL
),
played AS (
  SELECT season_year, batting, bowling, runs, CASE WHEN wickets >= 10 THEN 120 ELSE legal END AS balls
  FROM innings JOIN c USING (match_id) LEFT JOIN lost USING (match_id, innings_no)
  WHERE winner IS NOT NULL AND batting IN (SELECT lower(trim(team_name)) FROM team) AND bowling IN (SELECT lower(trim(team_name)) FROM team)
),
scored AS (SELECT season_year, batting AS team, 6.0::DOUBLE * sum(runs) / nullif(sum(balls), 0) AS rate FROM played GROUP BY ALL),
conceded AS (SELECT season_year, bowling AS team, 6.0::DOUBLE * sum(runs) / nullif(sum(balls), 0) AS rate FROM played GROUP BY ALL)
SELECT season_year, team_name, played, points::BIGINT AS points, s.rate - g.rate AS net_run_rate,
       (rank() OVER (PARTITION BY season_year ORDER BY points DESC, s.rate - g.rate DESC NULLS LAST))::INT AS position
FROM standing LEFT JOIN scored s USING (season_year, team) LEFT JOIN conceded g USING (season_year, team)
