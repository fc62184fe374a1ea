-- uses: regime_columns
SELECT date, 'offensive' AS basket, offensive_beta AS mean_beta, offensive_members AS members FROM regime_columns
UNION ALL
SELECT date, 'defensive', defensive_beta, defensive_members FROM regime_columns
