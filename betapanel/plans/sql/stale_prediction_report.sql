-- uses: forecast_normalize, last_observation
SELECT symbol, reason, dropped_rows, kept_rows FROM (
  SELECT p.symbol,
         CASE WHEN max(s.split_date) IS NULL THEN 'no_history' ELSE 'stale' END AS reason,
         CASE WHEN max(s.split_date) IS NULL THEN count(*)
              ELSE count(*) FILTER (WHERE p.date <= s.split_date) END AS dropped_rows,
         CASE WHEN max(s.split_date) IS NULL THEN 0
              ELSE count(*) FILTER (WHERE p.date > s.split_date) END AS kept_rows
  FROM forecast_normalize p LEFT JOIN last_observation s ON s.symbol = p.symbol
  GROUP BY p.symbol)
WHERE dropped_rows > 0
