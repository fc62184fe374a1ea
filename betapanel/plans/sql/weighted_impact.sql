-- uses: rolling_stats
SELECT r.symbol, r.date, r.rolling_beta, m.approx_weight_pct, r.rolling_beta * m.approx_weight_pct / 100 AS weighted_impact
FROM rolling_stats r LEFT JOIN sector_metadata m ON m.symbol = r.symbol
