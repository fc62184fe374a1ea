-- uses: sector_volatility
SELECT date,
       avg(rolling_beta) FILTER (WHERE symbol IN ('XLK', 'XLY', 'XLF')) AS offensive_beta,
       avg(rolling_beta) FILTER (WHERE symbol IN ('XLU', 'XLP', 'XLV')) AS defensive_beta,
       count(rolling_beta) FILTER (WHERE symbol IN ('XLK', 'XLY', 'XLF')) AS offensive_members,
       count(rolling_beta) FILTER (WHERE symbol IN ('XLU', 'XLP', 'XLV')) AS defensive_members,
       max(rolling_beta) FILTER (WHERE symbol = 'XLK') AS tech_beta,
       avg(rolling_beta) AS avg_market_beta,
       count(rolling_beta) AS n_rows
FROM sector_volatility GROUP BY date
