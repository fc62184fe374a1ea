-- uses: seed_load, clean_bars, daily_returns, sector_volatility, market_regime, risk_reward, forecast_combined
SELECT 'sector_metadata' AS table_name, 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS failures FROM seed_load
UNION ALL
SELECT 'sector_metadata' AS table_name, 'sector_name' AS column_name, count(*) FILTER (WHERE sector_name IS NULL) AS failures FROM seed_load
UNION ALL
SELECT 'sector_metadata' AS table_name, 'approx_weight_pct' AS column_name, count(*) FILTER (WHERE approx_weight_pct IS NULL) AS failures FROM seed_load
UNION ALL
SELECT 'stg_market_data' AS table_name, 'pk_symbol_date' AS column_name, count(*) FILTER (WHERE pk_symbol_date IS NULL) AS failures FROM clean_bars
UNION ALL
SELECT 'stg_market_data' AS table_name, 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS failures FROM clean_bars
UNION ALL
SELECT 'stg_market_data' AS table_name, 'close' AS column_name, count(*) FILTER (WHERE close IS NULL) AS failures FROM clean_bars
UNION ALL
SELECT 'int_daily_returns' AS table_name, 'daily_return' AS column_name, count(*) FILTER (WHERE daily_return IS NULL) AS failures FROM daily_returns
UNION ALL
SELECT 'mart_sector_volatility' AS table_name, 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS failures FROM sector_volatility
UNION ALL
SELECT 'mart_sector_volatility' AS table_name, 'sector_name' AS column_name, count(*) FILTER (WHERE sector_name IS NULL) AS failures FROM sector_volatility
UNION ALL
SELECT 'mart_sector_volatility' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS failures FROM sector_volatility
UNION ALL
SELECT 'mart_sector_volatility' AS table_name, 'rolling_beta' AS column_name, count(*) FILTER (WHERE rolling_beta IS NULL) AS failures FROM sector_volatility
UNION ALL
SELECT 'mart_sector_volatility' AS table_name, 'weighted_impact' AS column_name, count(*) FILTER (WHERE weighted_impact IS NULL) AS failures FROM sector_volatility
UNION ALL
SELECT 'mart_market_regime' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS failures FROM market_regime
UNION ALL
SELECT 'mart_market_regime' AS table_name, 'tech_bubble_ratio' AS column_name, count(*) FILTER (WHERE tech_bubble_ratio IS NULL) AS failures FROM market_regime
UNION ALL
SELECT 'mart_risk_reward_scatter' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS failures FROM risk_reward
UNION ALL
SELECT 'mart_risk_reward_scatter' AS table_name, 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS failures FROM risk_reward
UNION ALL
SELECT 'mart_risk_reward_scatter' AS table_name, 'sector_name' AS column_name, count(*) FILTER (WHERE sector_name IS NULL) AS failures FROM risk_reward
UNION ALL
SELECT 'mart_risk_reward_scatter' AS table_name, 'avg_risk_beta' AS column_name, count(*) FILTER (WHERE avg_risk_beta IS NULL) AS failures FROM risk_reward
UNION ALL
SELECT 'mart_risk_reward_scatter' AS table_name, 'total_return_pct' AS column_name, count(*) FILTER (WHERE total_return_pct IS NULL) AS failures FROM risk_reward
UNION ALL
SELECT 'mart_risk_reward_scatter' AS table_name, 'investment_type' AS column_name, count(*) FILTER (WHERE investment_type IS NULL) AS failures FROM risk_reward
UNION ALL
SELECT 'mart_forecast_combined' AS table_name, 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS failures FROM forecast_combined
UNION ALL
SELECT 'mart_forecast_combined' AS table_name, 'sector_name' AS column_name, count(*) FILTER (WHERE sector_name IS NULL) AS failures FROM forecast_combined
UNION ALL
SELECT 'mart_forecast_combined' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS failures FROM forecast_combined
UNION ALL
SELECT 'mart_forecast_combined' AS table_name, 'type' AS column_name, count(*) FILTER (WHERE type IS NULL) AS failures FROM forecast_combined
