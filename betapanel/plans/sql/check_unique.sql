-- uses: seed_load, clean_bars, market_regime, forecast_combined
SELECT 'sector_metadata' AS table_name, 'symbol' AS expression, value, n FROM (SELECT symbol AS value, count(*) AS n FROM seed_load WHERE (symbol) IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'stg_market_data' AS table_name, 'pk_symbol_date' AS expression, value, n FROM (SELECT pk_symbol_date AS value, count(*) AS n FROM clean_bars WHERE (pk_symbol_date) IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'mart_market_regime' AS table_name, 'date' AS expression, value, n FROM (SELECT strftime(date, '%Y-%m-%d') AS value, count(*) AS n FROM market_regime WHERE (strftime(date, '%Y-%m-%d')) IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'mart_forecast_combined' AS table_name, 'symbol || ''-'' || date' AS expression, value, n FROM (SELECT symbol || '-' || strftime(date, '%Y-%m-%d') AS value, count(*) AS n FROM forecast_combined WHERE (symbol || '-' || strftime(date, '%Y-%m-%d')) IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
