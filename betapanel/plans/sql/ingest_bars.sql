-- uses: ranked_quotes, universe_filter
-- Requested tickers only, first-landed row per key, latest 2200 bars per symbol.
SELECT symbol, date, open, close, low, high, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS k
      FROM ranked_quotes
      WHERE rn = 1 AND symbol IN (SELECT symbol FROM universe_filter))
WHERE k <= 2200
