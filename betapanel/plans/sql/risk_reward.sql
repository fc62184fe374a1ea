-- uses: risk_attach
SELECT symbol, date, sector_name, approx_weight_pct, avg_risk_beta, total_return_pct,
       CASE WHEN symbol = 'SPY' THEN 'Benchmark'
            WHEN total_return_pct > 0 AND avg_risk_beta < 1.0 THEN 'Safety (Buy)'
            WHEN total_return_pct > 0 AND avg_risk_beta >= 1.0 THEN 'Momentum (Ride)'
            WHEN total_return_pct <= 0 AND avg_risk_beta >= 1.0 THEN 'Toxic (Sell)'
            ELSE 'Stagnant (Avoid)' END AS investment_type
FROM (SELECT r.symbol, r.date,
             CASE WHEN r.symbol = 'SPY' THEN 'S&P 500 Benchmark' ELSE coalesce(m.sector_name, r.symbol) END AS sector_name,
             m.approx_weight_pct,
             CASE WHEN r.symbol = 'SPY' THEN 1.0 ELSE coalesce(r.rolling_beta, 0.0) END AS avg_risk_beta,
             r.total_return_pct
      FROM risk_attach r LEFT JOIN sector_metadata m ON m.symbol = r.symbol)
