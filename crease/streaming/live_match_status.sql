-- Latest (innings, over, ball) per match and the number of distinct rows seen.
SELECT match_id,
       arg_max(innings_no, (innings_no, over_id, ball_id)) AS innings_no,
       arg_max(over_id, (innings_no, over_id, ball_id)) AS over_id,
       arg_max(ball_id, (innings_no, over_id, ball_id)) AS ball_id,
       CAST(COUNT(*) AS BIGINT) AS deliveries
FROM (SELECT DISTINCT * FROM ball_by_ball) GROUP BY 1
