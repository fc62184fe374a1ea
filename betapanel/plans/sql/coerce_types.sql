-- uses: parsed_quotes
SELECT batch_id, landed_at, symbol, date, open, close, low, high, volume FROM parsed_quotes
