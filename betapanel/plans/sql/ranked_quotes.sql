-- uses: parsed_quotes
-- Dated parsed rows ranked within their key: earliest landing, smallest batch, smallest close.
SELECT *,
       row_number() OVER (PARTITION BY symbol, date
                          ORDER BY landed_at, batch_id, close NULLS LAST, open NULLS LAST,
                                   high NULLS LAST, low NULLS LAST, volume NULLS LAST,
                                   file_name, raw_symbol, raw_date) AS rn,
       count(*) OVER (PARTITION BY symbol, date) AS copies
FROM parsed_quotes
WHERE date IS NOT NULL
