-- Deliveries bowled in overs 1 to 6.
SELECT * FROM ball_by_ball WHERE over_id <= 6
