-- uses: ingest_bars
WITH seeded AS (SELECT upper(trim(symbol, ' ')) AS symbol, nullif(trim(sector_name, ' '), '') AS spelling,
                       CASE WHEN isfinite(approx_weight_pct) THEN approx_weight_pct END AS weight
                FROM sector_metadata),
spellings AS (SELECT lower(spelling) AS sector, spelling, row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) AS k
              FROM seeded WHERE spelling IS NOT NULL GROUP BY spelling),
symbols AS (SELECT symbol, count(*) AS seed_rows, count(DISTINCT n.spelling) AS sectors, count(DISTINCT weight) AS weights,
                   any_value(n.spelling) AS name, any_value(weight) AS weight
            FROM seeded s LEFT JOIN spellings n ON n.sector = lower(s.spelling) AND n.k = 1 GROUP BY symbol)
SELECT symbol,
       CASE WHEN sectors > 1 OR weights > 1 THEN 'conflicting' WHEN sectors = 0 OR weights = 0 THEN 'incomplete' ELSE 'accepted' END AS status,
       CASE WHEN sectors = 1 THEN name END AS sector_name, CASE WHEN weights = 1 THEN weight END AS approx_weight_pct, seed_rows
FROM symbols
UNION ALL
SELECT DISTINCT symbol, 'unseeded', NULL, NULL, 0 FROM ingest_bars
WHERE symbol <> 'SPY' AND symbol NOT IN (SELECT symbol FROM symbols)
