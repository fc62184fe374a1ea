-- uses: ingest_bars, parsed_quotes
-- Both versions of the bars side by side; a latest beta needs the last 91 aligned returns only.
WITH corrections AS (SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at DESC, batch_id DESC, close DESC) AS k
                     FROM parsed_quotes WHERE close > 0 AND date IS NOT NULL),
restated AS (SELECT b.symbol, b.date, b.close, coalesce(c.close, b.close) AS new_close
             FROM ingest_bars b LEFT JOIN corrections c ON c.symbol = b.symbol AND c.date = b.date AND c.k = 1),
versions AS (SELECT 'published' AS version, symbol, date, close FROM restated
             UNION ALL SELECT 'restated', symbol, date, new_close FROM restated),
moves AS (SELECT version, symbol, date, close / nullif(before, 0) - 1 AS move
          FROM (SELECT *, lag(close) OVER (PARTITION BY version, symbol ORDER BY date) AS before FROM versions)
          WHERE before IS NOT NULL),
aligned AS (SELECT i.version, i.symbol, i.move AS s, m.move AS m,
                   row_number() OVER (PARTITION BY i.version, i.symbol ORDER BY i.date DESC) AS k
            FROM moves i JOIN moves m ON m.version = i.version AND m.date = i.date AND m.symbol = 'SPY'
            WHERE i.symbol <> 'SPY'),
betas AS (SELECT version, symbol, CASE WHEN v = 0 THEN 0.0 ELSE c / v END AS beta
          FROM (SELECT version, symbol, sum(m * s) - sum(m) * sum(s) / count(*) AS c, sum(m * m) - sum(m) * sum(m) / count(*) AS v
                FROM aligned WHERE k <= 91 GROUP BY version, symbol))
SELECT r.symbol, count(*) AS n_bars, count(*) FILTER (WHERE r.close IS DISTINCT FROM r.new_close) AS corrected_bars,
       max(abs(r.new_close - r.close) / nullif(abs(r.close), 0) * 100) AS largest_change_pct,
       any_value(p.beta) AS published_beta, any_value(n.beta) AS restated_beta
FROM restated r
LEFT JOIN betas p ON p.symbol = r.symbol AND p.version = 'published'
LEFT JOIN betas n ON n.symbol = r.symbol AND n.version = 'restated'
GROUP BY r.symbol
