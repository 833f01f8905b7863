-- Match rows with the margin category.
SELECT *, CASE WHEN win_margin > 100 THEN 'high'
               WHEN win_margin < 100 AND win_margin > 50 THEN 'medium' ELSE 'low' END AS margin_win_category
FROM match_info
