-- volatility_alerts
-- uses: adjusted_returns
SELECT r.symbol, r.date, r.daily_return, r.usual_move, m.daily_return AS market_return
FROM (SELECT *, stddev_samp(daily_return) OVER earlier AS usual_move, count(daily_return) OVER earlier AS known
      FROM adjusted_returns
      WINDOW earlier AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING)) r
LEFT JOIN adjusted_returns m ON m.symbol = 'SPY' AND m.date = r.date
WHERE r.known = 90 AND abs(r.daily_return) > 3 * r.usual_move
