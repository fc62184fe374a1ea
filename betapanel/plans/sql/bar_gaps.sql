-- uses: ingest_bars
-- Brute force: every benchmark date inside each instrument's range, minus the instrument's own dates.
SELECT r.symbol, b.date
FROM (SELECT symbol, min(date) AS lo, max(date) AS hi FROM ingest_bars WHERE symbol <> 'SPY' GROUP BY symbol) r
JOIN (SELECT DISTINCT date FROM ingest_bars WHERE symbol = 'SPY') b ON b.date > r.lo AND b.date < r.hi
WHERE NOT EXISTS (SELECT 1 FROM ingest_bars x WHERE x.symbol = r.symbol AND x.date = b.date)
