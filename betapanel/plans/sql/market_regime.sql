-- uses: regime_columns
SELECT date, offensive_beta, defensive_beta, offensive_beta - defensive_beta AS sentiment_spread,
       tech_beta / avg_market_beta AS tech_bubble_ratio
FROM regime_columns
WHERE tech_beta IS NOT NULL AND avg_market_beta IS NOT NULL AND avg_market_beta <> 0
