-- uses: daily_returns
SELECT s.symbol, s.date, s.daily_return AS sector_return, m.daily_return AS market_return
FROM daily_returns s JOIN daily_returns m ON m.date = s.date AND m.symbol = 'SPY'
WHERE s.symbol <> 'SPY'
