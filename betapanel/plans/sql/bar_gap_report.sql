-- uses: ingest_bars, bar_gaps
SELECT s.symbol, s.first_date, s.last_date, s.bar_days, coalesce(g.missing_days, 0) AS missing_days,
       s.bar_days / (s.bar_days + coalesce(g.missing_days, 0)) AS coverage
FROM (SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS bar_days
      FROM ingest_bars WHERE symbol <> 'SPY' GROUP BY symbol) s
LEFT JOIN (SELECT symbol, count(*) AS missing_days FROM bar_gaps GROUP BY symbol) g ON g.symbol = s.symbol
