-- Legal deliveries with the running score to the end of the over and the high-impact flag.
SELECT b.*,
       CAST(SUM(runs_scored) OVER (PARTITION BY match_id, innings_no ORDER BY over_id
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_runs,
       CASE WHEN runs_scored + extra_runs > 6 OR bowler_wicket = true THEN true ELSE false END AS high_impact
FROM ball_by_ball b WHERE wides = 0 AND noballs = 0
