-- Every team row, unchanged.
SELECT * FROM team
