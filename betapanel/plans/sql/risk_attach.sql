-- uses: horizon_return, sector_volatility
SELECT h.symbol, h.date, h.total_return_pct, v.rolling_beta
FROM horizon_return h LEFT JOIN sector_volatility v ON v.symbol = h.symbol AND v.date = h.date
