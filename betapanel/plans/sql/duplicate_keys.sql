-- uses: parsed_quotes
SELECT symbol, date, count(*) AS n FROM parsed_quotes WHERE date IS NOT NULL
GROUP BY symbol, date HAVING count(*) > 1
