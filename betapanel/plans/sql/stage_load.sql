-- uses: ingest_bars
SELECT count(*) AS row_count FROM ingest_bars
