-- Deliveries with the missing values that other values determine, and the number filled in each row.
WITH m AS (SELECT match_id, season_year, match_date AS day FROM match_info QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY match_sk DESC) = 1),
r AS (
  SELECT b.*, m.season_year, m.day,
         (extra_runs IS NULL)::INT + (wides IS NULL)::INT + (noballs IS NULL)::INT + (legbyes IS NULL)::INT + (byes IS NULL)::INT + (penalty IS NULL)::INT AS gaps,
         coalesce(wides, 0) + coalesce(noballs, 0) + coalesce(legbyes, 0) + coalesce(byes, 0) + coalesce(penalty, 0) AS parts,
         CASE WHEN out_type IN ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket') THEN true
              WHEN out_type IS NOT NULL THEN false WHEN player_out IS NULL THEN false END AS wicket
  FROM ball_by_ball b LEFT JOIN m USING (match_id)
),
s AS (SELECT *, CASE WHEN gaps <> 1 THEN NULL WHEN extra_runs IS NULL AND parts >= 0 THEN parts WHEN extra_runs >= parts THEN extra_runs - parts END AS missing FROM r)
SELECT * EXCLUDE (season_year, day, gaps, parts, wicket, missing) REPLACE (
         coalesce(season, season_year) AS season, coalesce(match_date, day) AS match_date, coalesce(bowler_wicket, wicket) AS bowler_wicket,
         coalesce(extra_runs, missing) AS extra_runs, coalesce(wides, missing) AS wides, coalesce(noballs, missing) AS noballs,
         coalesce(legbyes, missing) AS legbyes, coalesce(byes, missing) AS byes, coalesce(penalty, missing) AS penalty),
       ((season IS NULL AND season_year IS NOT NULL)::INT + (match_date IS NULL AND day IS NOT NULL)::INT
        + (bowler_wicket IS NULL AND wicket IS NOT NULL)::INT + (missing IS NOT NULL)::INT)::INT AS filled
FROM s
