-- uses: forecast_normalize, last_observation
SELECT p.symbol,
       CASE WHEN p.symbol = 'SPY' THEN 'S&P 500 Benchmark' ELSE coalesce(m.sector_name, p.symbol) END AS sector_name,
       p.date, CAST(NULL AS DOUBLE) AS actual_beta, p.forecast AS forecast_beta, p.lower_bound, p.upper_bound,
       'forecast' AS type
FROM forecast_normalize p
JOIN last_observation s ON s.symbol = p.symbol
LEFT JOIN sector_metadata m ON m.symbol = p.symbol
WHERE p.date > s.split_date
