-- uses: risk_reward, market_regime, forecast_combined
SELECT 'mart_risk_reward_scatter' AS table_name, count(*) AS row_count FROM risk_reward
UNION ALL SELECT 'mart_market_regime', count(*) FROM market_regime
UNION ALL SELECT 'mart_forecast_combined', count(*) FROM forecast_combined
