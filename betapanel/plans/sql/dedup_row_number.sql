-- uses: parsed_quotes
SELECT symbol, date, open, close, low, high, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
                                   ORDER BY open NULLS LAST, high NULLS LAST, low NULLS LAST,
                                            close NULLS LAST, volume NULLS LAST) AS rn
      FROM parsed_quotes WHERE date IS NOT NULL)
WHERE rn = 1
