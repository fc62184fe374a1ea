-- uses: seed_load, clean_bars, daily_returns, sector_volatility, market_regime, risk_reward, forecast_combined, ingest_bars
SELECT 'sector_metadata' AS table_name, 'not_null:symbol' AS check_name, count(*) FILTER (WHERE symbol IS NULL) AS failures FROM seed_load
UNION ALL
SELECT 'sector_metadata' AS table_name, 'not_null:sector_name' AS check_name, count(*) FILTER (WHERE sector_name IS NULL) AS failures FROM seed_load
UNION ALL
SELECT 'sector_metadata' AS table_name, 'not_null:approx_weight_pct' AS check_name, count(*) FILTER (WHERE approx_weight_pct IS NULL) AS failures FROM seed_load
UNION ALL
SELECT 'stg_market_data' AS table_name, 'not_null:pk_symbol_date' AS check_name, count(*) FILTER (WHERE pk_symbol_date IS NULL) AS failures FROM clean_bars
UNION ALL
SELECT 'stg_market_data' AS table_name, 'not_null:symbol' AS check_name, count(*) FILTER (WHERE symbol IS NULL) AS failures FROM clean_bars
UNION ALL
SELECT 'stg_market_data' AS table_name, 'not_null:close' AS check_name, count(*) FILTER (WHERE close IS NULL) AS failures FROM clean_bars
UNION ALL
SELECT 'int_daily_returns' AS table_name, 'not_null:daily_return' AS check_name, count(*) FILTER (WHERE daily_return IS NULL) AS failures FROM daily_returns
UNION ALL
SELECT 'mart_sector_volatility' AS table_name, 'not_null:symbol' AS check_name, count(*) FILTER (WHERE symbol IS NULL) AS failures FROM sector_volatility
UNION ALL
SELECT 'mart_sector_volatility' AS table_name, 'not_null:sector_name' AS check_name, count(*) FILTER (WHERE sector_name IS NULL) AS failures FROM sector_volatility
UNION ALL
SELECT 'mart_sector_volatility' AS table_name, 'not_null:date' AS check_name, count(*) FILTER (WHERE date IS NULL) AS failures FROM sector_volatility
UNION ALL
SELECT 'mart_sector_volatility' AS table_name, 'not_null:rolling_beta' AS check_name, count(*) FILTER (WHERE rolling_beta IS NULL) AS failures FROM sector_volatility
UNION ALL
SELECT 'mart_sector_volatility' AS table_name, 'not_null:weighted_impact' AS check_name, count(*) FILTER (WHERE weighted_impact IS NULL) AS failures FROM sector_volatility
UNION ALL
SELECT 'mart_market_regime' AS table_name, 'not_null:date' AS check_name, count(*) FILTER (WHERE date IS NULL) AS failures FROM market_regime
UNION ALL
SELECT 'mart_market_regime' AS table_name, 'not_null:tech_bubble_ratio' AS check_name, count(*) FILTER (WHERE tech_bubble_ratio IS NULL) AS failures FROM market_regime
UNION ALL
SELECT 'mart_risk_reward_scatter' AS table_name, 'not_null:date' AS check_name, count(*) FILTER (WHERE date IS NULL) AS failures FROM risk_reward
UNION ALL
SELECT 'mart_risk_reward_scatter' AS table_name, 'not_null:symbol' AS check_name, count(*) FILTER (WHERE symbol IS NULL) AS failures FROM risk_reward
UNION ALL
SELECT 'mart_risk_reward_scatter' AS table_name, 'not_null:sector_name' AS check_name, count(*) FILTER (WHERE sector_name IS NULL) AS failures FROM risk_reward
UNION ALL
SELECT 'mart_risk_reward_scatter' AS table_name, 'not_null:avg_risk_beta' AS check_name, count(*) FILTER (WHERE avg_risk_beta IS NULL) AS failures FROM risk_reward
UNION ALL
SELECT 'mart_risk_reward_scatter' AS table_name, 'not_null:total_return_pct' AS check_name, count(*) FILTER (WHERE total_return_pct IS NULL) AS failures FROM risk_reward
UNION ALL
SELECT 'mart_risk_reward_scatter' AS table_name, 'not_null:investment_type' AS check_name, count(*) FILTER (WHERE investment_type IS NULL) AS failures FROM risk_reward
UNION ALL
SELECT 'mart_forecast_combined' AS table_name, 'not_null:symbol' AS check_name, count(*) FILTER (WHERE symbol IS NULL) AS failures FROM forecast_combined
UNION ALL
SELECT 'mart_forecast_combined' AS table_name, 'not_null:sector_name' AS check_name, count(*) FILTER (WHERE sector_name IS NULL) AS failures FROM forecast_combined
UNION ALL
SELECT 'mart_forecast_combined' AS table_name, 'not_null:date' AS check_name, count(*) FILTER (WHERE date IS NULL) AS failures FROM forecast_combined
UNION ALL
SELECT 'mart_forecast_combined' AS table_name, 'not_null:type' AS check_name, count(*) FILTER (WHERE type IS NULL) AS failures FROM forecast_combined
UNION ALL
SELECT 'sector_metadata', 'unique:symbol', count(*) FROM (SELECT symbol AS value FROM seed_load WHERE (symbol) IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'stg_market_data', 'unique:pk_symbol_date', count(*) FROM (SELECT pk_symbol_date AS value FROM clean_bars WHERE (pk_symbol_date) IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'mart_market_regime', 'unique:date', count(*) FROM (SELECT strftime(date, '%Y-%m-%d') AS value FROM market_regime WHERE (strftime(date, '%Y-%m-%d')) IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'mart_forecast_combined', 'unique:symbol || ''-'' || date', count(*) FROM (SELECT symbol || '-' || strftime(date, '%Y-%m-%d') AS value FROM forecast_combined WHERE (symbol || '-' || strftime(date, '%Y-%m-%d')) IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'mart_forecast_combined', 'accepted_values:type', count(*) FROM forecast_combined WHERE type IS NOT NULL AND type NOT IN ('history', 'forecast')
UNION ALL
SELECT 'mart_risk_reward_scatter', 'accepted_values:investment_type', count(*) FROM risk_reward WHERE investment_type IS NOT NULL AND investment_type NOT IN ('Safety (Buy)', 'Momentum (Ride)', 'Toxic (Sell)', 'Stagnant (Avoid)', 'Benchmark')
UNION ALL
SELECT 'market_data', 'no_duplicates:symbol,date', count(*) FROM (SELECT symbol, date FROM ingest_bars GROUP BY symbol, date HAVING count(*) > 1)
UNION ALL
SELECT 'mart_forecast_combined', 'forecast_after_history', count(*) FROM forecast_combined f JOIN (SELECT symbol, max(date) AS d FROM forecast_combined WHERE type = 'history' GROUP BY symbol) h ON h.symbol = f.symbol WHERE f.type = 'forecast' AND f.date <= h.d
