-- uses: clean_bars
SELECT symbol, date, close, lag(close, 90) OVER (PARTITION BY symbol ORDER BY date) AS lagged_close FROM clean_bars
