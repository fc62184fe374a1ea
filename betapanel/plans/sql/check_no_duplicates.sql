-- uses: parsed_quotes, ingest_bars
SELECT table_name, sum(n) AS total_rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT 'market_data_stage' AS table_name, symbol, date, count(*) AS n
      FROM parsed_quotes WHERE date IS NOT NULL GROUP BY symbol, date
      UNION ALL
      SELECT 'market_data', symbol, date, count(*) FROM ingest_bars GROUP BY symbol, date)
GROUP BY table_name
