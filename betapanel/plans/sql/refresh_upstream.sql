-- uses: sector_volatility
SELECT * FROM sector_volatility
