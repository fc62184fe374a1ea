-- uses: ingest_bars
SELECT symbol, date, close, split_ratio,
       close / coalesce(product(split_ratio) OVER (PARTITION BY symbol ORDER BY date DESC
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS adjusted_close
FROM (SELECT symbol, date, close,
             coalesce(max(k) FILTER (WHERE close > 0 AND abs(before / close - k) <= k / 32),
                      1 / max(k) FILTER (WHERE close > 0 AND abs(close / before - k) <= k / 32), 1) AS split_ratio
      FROM (SELECT symbol, date, close,
                   last_value(CASE WHEN close > 0 THEN close END IGNORE NULLS)
                       OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
            FROM ingest_bars), (SELECT CAST(unnest(range(2, 11)) AS DOUBLE) AS k)
      GROUP BY symbol, date, close, before)
