-- uses: regime_columns
SELECT date, offensive_beta, defensive_beta, offensive_beta - defensive_beta AS sentiment_spread FROM regime_columns
