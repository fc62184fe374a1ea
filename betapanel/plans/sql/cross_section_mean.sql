-- uses: regime_columns
SELECT date, avg_market_beta, n_rows FROM regime_columns
