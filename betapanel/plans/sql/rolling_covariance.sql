-- uses: rolling_stats
SELECT symbol, date, n, rolling_covariance, rolling_market_variance FROM rolling_stats
