-- uses: benchmark_align
SELECT symbol, date,
       count(*) OVER w AS n,
       sum(market_return) OVER w AS sum_m,
       sum(sector_return) OVER w AS sum_s,
       sum(market_return * sector_return) OVER w AS sum_ms,
       sum(market_return * market_return) OVER w AS sum_mm
FROM benchmark_align
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 90 PRECEDING AND CURRENT ROW)
