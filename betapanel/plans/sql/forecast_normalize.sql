SELECT replace(series, '"', '') AS symbol, CAST(ts AS DATE) AS date, forecast, lower_bound, upper_bound
FROM forecast_raw
