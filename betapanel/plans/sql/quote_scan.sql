-- Landed rows unchanged, with the landing time as arrival.
SELECT batch_id, file_name, landed_at AS arrival, symbol, date, open, high, low, close, volume
FROM landed_quotes
