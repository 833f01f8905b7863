-- Delivery rows that pass validation, unchanged.
SELECT * FROM ball_by_ball
WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND over_id IS NOT NULL AND ball_id IS NOT NULL
  AND striker IS NOT NULL AND bowler IS NOT NULL
  AND (runs_scored IS NULL OR runs_scored >= 0) AND (extra_runs IS NULL OR extra_runs >= 0)
  AND (wides IS NULL OR wides >= 0) AND (noballs IS NULL OR noballs >= 0)
