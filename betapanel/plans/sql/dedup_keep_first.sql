-- uses: ranked_quotes
SELECT symbol, date, open, close, low, high, volume, landed_at, batch_id, copies
FROM ranked_quotes WHERE rn = 1
