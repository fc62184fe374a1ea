-- uses: ingest_bars
SELECT b.symbol, m.sector_name, m.approx_weight_pct,
       CASE WHEN b.symbol = 'SPY' THEN 'S&P 500 Benchmark' ELSE coalesce(m.sector_name, b.symbol) END AS label
FROM (SELECT DISTINCT symbol FROM ingest_bars) b LEFT JOIN sector_metadata m ON m.symbol = b.symbol
