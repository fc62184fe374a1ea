-- uses: forecast_normalize, last_observation
SELECT p.symbol, p.date, p.forecast AS forecast_beta, s.split_date AS max_hist_date
FROM forecast_normalize p JOIN last_observation s ON s.symbol = p.symbol
WHERE p.date <= s.split_date
