-- Match rows with a toss decision.
SELECT * FROM match_info WHERE toss_name IS NOT NULL
