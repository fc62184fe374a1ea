-- uses: ranked_quotes
SELECT batch_id, file_name, symbol, date, 'null_date' AS rule, CAST(NULL AS VARCHAR) AS "column" FROM landed_quotes WHERE date IS NULL
UNION ALL
SELECT batch_id, file_name, symbol, date, 'bad_date', NULL FROM landed_quotes WHERE date IS NOT NULL AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NULL
UNION ALL
SELECT batch_id, file_name, symbol, date, 'symbol_format', NULL FROM landed_quotes WHERE symbol <> upper(trim(symbol, ' '))
UNION ALL
SELECT batch_id, file_name, symbol, date, 'bad_number', 'open' FROM landed_quotes WHERE open IS NOT NULL AND NOT coalesce(isfinite(try_cast(open AS DOUBLE)), false)
UNION ALL
SELECT batch_id, file_name, symbol, date, 'null_value', 'open' FROM landed_quotes WHERE open IS NULL
UNION ALL
SELECT batch_id, file_name, symbol, date, 'bad_number', 'high' FROM landed_quotes WHERE high IS NOT NULL AND NOT coalesce(isfinite(try_cast(high AS DOUBLE)), false)
UNION ALL
SELECT batch_id, file_name, symbol, date, 'null_value', 'high' FROM landed_quotes WHERE high IS NULL
UNION ALL
SELECT batch_id, file_name, symbol, date, 'bad_number', 'low' FROM landed_quotes WHERE low IS NOT NULL AND NOT coalesce(isfinite(try_cast(low AS DOUBLE)), false)
UNION ALL
SELECT batch_id, file_name, symbol, date, 'null_value', 'low' FROM landed_quotes WHERE low IS NULL
UNION ALL
SELECT batch_id, file_name, symbol, date, 'bad_number', 'close' FROM landed_quotes WHERE close IS NOT NULL AND NOT coalesce(isfinite(try_cast(close AS DOUBLE)), false)
UNION ALL
SELECT batch_id, file_name, symbol, date, 'null_value', 'close' FROM landed_quotes WHERE close IS NULL
UNION ALL
SELECT batch_id, file_name, symbol, date, 'bad_number', 'volume' FROM landed_quotes WHERE volume IS NOT NULL AND NOT coalesce(isfinite(try_cast(volume AS DOUBLE)), false)
UNION ALL
SELECT batch_id, file_name, symbol, date, 'null_value', 'volume' FROM landed_quotes WHERE volume IS NULL
UNION ALL
SELECT batch_id, file_name, raw_symbol, raw_date, 'superseded', NULL FROM ranked_quotes WHERE rn > 1
