-- uses: forecast_model
SELECT symbol, n_points, first_date, last_date FROM forecast_model
