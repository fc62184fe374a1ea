-- Distinct trimmed, upper-cased, non-empty tickers of every request.
SELECT DISTINCT request_id, symbol
FROM (SELECT request_id, upper(trim(unnest(string_split(symbols, ',')), ' ')) AS symbol FROM ingest_requests)
WHERE symbol <> ''
