-- Distinct delivery rows over all columns.
SELECT DISTINCT * FROM ball_by_ball
