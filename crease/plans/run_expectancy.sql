-- Mean further runs of first innings by overs bowled and wickets lost.
WITH current AS (SELECT match_id, arg_max(match_winner IS NOT NULL, match_sk) AS decided FROM match_info GROUP BY ALL),
d AS (SELECT DISTINCT b.* FROM ball_by_ball b JOIN current c ON b.match_id = c.match_id AND c.decided WHERE innings_no = 1),
overs AS (SELECT match_id, over_id, sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) AS runs FROM d GROUP BY ALL),
fallen AS (SELECT DISTINCT match_id, over_id, ball_id, player_out FROM d WHERE player_out IS NOT NULL AND out_type IS DISTINCT FROM 'retired hurt'),
states AS (
  SELECT o.over_id, (SELECT count(*) FROM fallen f WHERE f.match_id = o.match_id AND f.over_id <= o.over_id) AS wickets,
         coalesce((SELECT sum(runs) FROM overs l WHERE l.match_id = o.match_id AND l.over_id > o.over_id), 0) AS further
  FROM overs o
  UNION ALL
  SELECT 0, 0, sum(runs) FROM overs GROUP BY match_id
)
SELECT over_id::INT AS over_id, wickets::BIGINT AS wickets, count(*) AS innings, sum(further)::DOUBLE / count(*) AS further_runs
FROM states GROUP BY over_id, wickets
