-- adjusted_returns
-- uses: split_adjusted_bars
SELECT symbol, date, adjusted_close / lag(adjusted_close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS daily_return
FROM split_adjusted_bars WHERE adjusted_close > 0
