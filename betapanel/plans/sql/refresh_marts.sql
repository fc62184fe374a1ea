-- uses: sector_volatility, beta_forecast_predict, market_regime, risk_reward, history_seam, last_observation
-- Row counts of every table the one-job refresh writes; the combined mart takes the fresh predictions.
SELECT 'mart_sector_volatility' AS table_name, count(*) AS row_count FROM sector_volatility
UNION ALL SELECT 'sector_volatility_prediction', count(*) FROM beta_forecast_predict
UNION ALL SELECT 'mart_market_regime', count(*) FROM market_regime
UNION ALL SELECT 'mart_risk_reward_scatter', count(*) FROM risk_reward
UNION ALL SELECT 'mart_forecast_combined',
       (SELECT count(*) FROM history_seam)
     + (SELECT count(*) FROM beta_forecast_predict p
        JOIN last_observation s ON s.symbol = p.symbol
        LEFT JOIN sector_metadata m ON m.symbol = p.symbol
        WHERE p.date > s.split_date)
