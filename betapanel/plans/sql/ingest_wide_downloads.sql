-- uses: flatten_quotes
SELECT symbol, date, open, close, low, high, CAST(round(volume) AS BIGINT) AS volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS k
      FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY download_id) AS rn FROM flatten_quotes)
      WHERE rn = 1)
WHERE k <= 2200
