-- What became of each landed file's rows, all symbols and dates loaded.
SELECT file_name, count(*) AS rows_read, count(*) FILTER (WHERE day IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE day IS NOT NULL AND rn = 1) AS rows_kept,
       count(*) FILTER (WHERE day IS NOT NULL AND rn > 1) AS rows_superseded
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY landed_at, batch_id, price NULLS LAST, file_name) AS rn
      FROM (SELECT file_name, landed_at, batch_id, upper(trim(symbol, ' ')) AS symbol,
                   CASE WHEN regexp_full_match(left(date, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(left(date, 10) AS DATE) END AS day,
                   CASE WHEN isfinite(TRY_CAST(close AS DOUBLE)) THEN TRY_CAST(close AS DOUBLE) END AS price
            FROM landed_quotes))
GROUP BY file_name
