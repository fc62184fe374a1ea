-- uses: check_suite
SELECT * FROM check_suite
WHERE table_name IN ('mart_market_regime', 'mart_risk_reward_scatter', 'mart_forecast_combined')
