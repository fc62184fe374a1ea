-- uses: sector_volatility
SELECT date,
       max(rolling_beta) FILTER (WHERE symbol = 'XLK') AS beta_xlk,
       max(rolling_beta) FILTER (WHERE symbol = 'XLF') AS beta_xlf,
       max(rolling_beta) FILTER (WHERE symbol = 'XLY') AS beta_xly,
       max(rolling_beta) FILTER (WHERE symbol = 'XLI') AS beta_xli,
       max(rolling_beta) FILTER (WHERE symbol = 'XLE') AS beta_xle,
       max(rolling_beta) FILTER (WHERE symbol = 'XLB') AS beta_xlb,
       max(rolling_beta) FILTER (WHERE symbol = 'XLV') AS beta_xlv,
       max(rolling_beta) FILTER (WHERE symbol = 'XLU') AS beta_xlu,
       max(rolling_beta) FILTER (WHERE symbol = 'XLC') AS beta_xlc,
       max(rolling_beta) FILTER (WHERE symbol = 'XLP') AS beta_xlp,
       max(rolling_beta) FILTER (WHERE symbol = 'XLRE') AS beta_xlre
FROM sector_volatility
WHERE symbol IN ('XLK', 'XLF', 'XLY', 'XLI', 'XLE', 'XLB', 'XLV', 'XLU', 'XLC', 'XLP', 'XLRE')
GROUP BY date
