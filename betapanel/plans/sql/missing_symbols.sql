-- uses: universe_filter
SELECT u.request_id, u.symbol
FROM universe_filter u
WHERE NOT EXISTS (SELECT 1 FROM landed_quotes q WHERE upper(trim(q.symbol, ' ')) = u.symbol)
