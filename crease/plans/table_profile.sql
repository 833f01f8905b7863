-- Size, gaps, distinct values and most frequent value count of every column.
WITH cells AS (
  SELECT 'ball_by_ball' AS table_name, column_name, value, count(*) AS n FROM (SELECT COLUMNS(*)::VARCHAR FROM ball_by_ball) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY ALL
  UNION ALL SELECT 'match_info', column_name, value, count(*) FROM (SELECT COLUMNS(*)::VARCHAR FROM match_info) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY ALL
  UNION ALL SELECT 'player', column_name, value, count(*) FROM (SELECT COLUMNS(*)::VARCHAR FROM player) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY ALL
  UNION ALL SELECT 'player_match', column_name, value, count(*) FROM (SELECT COLUMNS(*)::VARCHAR FROM player_match) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY ALL
  UNION ALL SELECT 'team', column_name, value, count(*) FROM (SELECT COLUMNS(*)::VARCHAR FROM team) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY ALL
)
SELECT table_name, lower(column_name) AS column_name, sum(n)::BIGINT AS row_count, coalesce(sum(n) FILTER (WHERE value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_values, coalesce(max(n) FILTER (WHERE value IS NOT NULL), 0)::BIGINT AS top_count
FROM cells GROUP BY ALL
