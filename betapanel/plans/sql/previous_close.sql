-- uses: clean_bars
SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close FROM clean_bars
