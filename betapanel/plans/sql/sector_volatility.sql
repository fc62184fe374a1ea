-- uses: volatility_weighted
SELECT symbol, sector_name, date, rolling_covariance, rolling_market_variance, rolling_beta, weighted_impact
FROM volatility_weighted
