-- Match rows with year, month and day of the match date.
SELECT *, CAST(year(match_date) AS INTEGER) AS year, CAST(month(match_date) AS INTEGER) AS month,
       CAST(day(match_date) AS INTEGER) AS day
FROM match_info
