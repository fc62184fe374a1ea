-- uses: ranked_quotes
SELECT symbol, date, open, close, low, high, volume FROM ranked_quotes WHERE rn = 1
