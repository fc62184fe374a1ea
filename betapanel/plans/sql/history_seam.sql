-- uses: sector_volatility, last_observation
SELECT v.symbol, v.sector_name, v.date, v.rolling_beta AS actual_beta,
       CASE WHEN v.date = s.split_date THEN v.rolling_beta END AS forecast_beta,
       CAST(NULL AS DOUBLE) AS lower_bound, CAST(NULL AS DOUBLE) AS upper_bound, 'history' AS type
FROM sector_volatility v JOIN last_observation s ON s.symbol = v.symbol
WHERE v.rolling_beta IS NOT NULL
