-- uses: sector_volatility
SELECT date, rolling_beta, symbol FROM sector_volatility
WHERE rolling_beta IS NOT NULL AND date >= DATE '2026-01-01' - INTERVAL 730 DAY
