-- uses: rolling_stats
SELECT symbol, date, rolling_beta FROM rolling_stats
