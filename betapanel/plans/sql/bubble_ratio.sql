-- uses: regime_columns
SELECT date, tech_beta, avg_market_beta,
       CASE WHEN avg_market_beta = 0 THEN 0.0 ELSE tech_beta / avg_market_beta END AS tech_bubble_ratio
FROM regime_columns
