-- uses: risk_reward, forecast_combined
SELECT 'mart_forecast_combined' AS table_name, 'type' AS column_name, type AS value, count(*) AS n
FROM forecast_combined WHERE type IS NOT NULL AND type NOT IN ('history', 'forecast') GROUP BY type
UNION ALL
SELECT 'mart_risk_reward_scatter', 'investment_type', investment_type, count(*)
FROM risk_reward
WHERE investment_type IS NOT NULL
  AND investment_type NOT IN ('Safety (Buy)', 'Momentum (Ride)', 'Toxic (Sell)', 'Stagnant (Avoid)', 'Benchmark')
GROUP BY investment_type
