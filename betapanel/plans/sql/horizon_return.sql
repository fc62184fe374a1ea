-- uses: lagged_close
SELECT symbol, date, close, lagged_close, (close - lagged_close) / nullif(lagged_close, 0) * 100 AS total_return_pct
FROM lagged_close WHERE lagged_close IS NOT NULL
