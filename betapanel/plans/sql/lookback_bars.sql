-- uses: full_refresh
SELECT symbol, date, open, close, low, high, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS k FROM full_refresh)
WHERE k <= 2200
