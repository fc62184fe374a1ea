-- Landed quote text parsed into typed bar columns, one row per landed row.
SELECT batch_id, landed_at,
       upper(trim(symbol, ' ')) AS symbol,
       CAST(strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
       CASE WHEN isfinite(try_cast(open AS DOUBLE)) THEN try_cast(open AS DOUBLE) END AS open,
       CASE WHEN isfinite(try_cast(close AS DOUBLE)) THEN try_cast(close AS DOUBLE) END AS close,
       CASE WHEN isfinite(try_cast(low AS DOUBLE)) THEN try_cast(low AS DOUBLE) END AS low,
       CASE WHEN isfinite(try_cast(high AS DOUBLE)) THEN try_cast(high AS DOUBLE) END AS high,
       CAST(round(CASE WHEN isfinite(try_cast(volume AS DOUBLE)) THEN try_cast(volume AS DOUBLE) END) AS BIGINT) AS volume,
       file_name, symbol AS raw_symbol, date AS raw_date
FROM landed_quotes
