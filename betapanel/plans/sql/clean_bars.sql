-- uses: ingest_bars
SELECT symbol, date, open, high, low, close, volume, symbol || '|' || strftime(date, '%Y-%m-%d') AS pk_symbol_date
FROM (SELECT DISTINCT upper(symbol) AS symbol, CAST(date AS DATE) AS date, CAST(open AS DOUBLE) AS open,
             CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close,
             CAST(volume AS DOUBLE) AS volume
      FROM ingest_bars WHERE date IS NOT NULL)
