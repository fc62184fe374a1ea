-- uses: check_suite
SELECT * FROM check_suite
WHERE table_name IN ('sector_metadata', 'stg_market_data', 'int_daily_returns', 'mart_sector_volatility')
