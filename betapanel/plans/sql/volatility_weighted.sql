-- uses: rolling_stats
-- The volatility mart with the seed weight behind each impact.
SELECT r.symbol, m.sector_name, r.date, r.rolling_covariance, r.rolling_market_variance, r.rolling_beta,
       r.rolling_beta * m.approx_weight_pct / 100 AS weighted_impact, m.approx_weight_pct
FROM rolling_stats r LEFT JOIN sector_metadata m ON m.symbol = r.symbol
