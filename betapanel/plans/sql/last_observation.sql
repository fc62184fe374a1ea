-- uses: sector_volatility
SELECT symbol, max(date) AS split_date FROM sector_volatility WHERE rolling_beta IS NOT NULL GROUP BY symbol
