-- uses: previous_close
SELECT symbol, date, close, (close - prev_close) / nullif(prev_close, 0) AS daily_return
FROM previous_close WHERE prev_close IS NOT NULL
