-- uses: volatility_weighted
SELECT date, sum(weighted_impact) AS index_beta,
       sum(approx_weight_pct) FILTER (WHERE weighted_impact IS NOT NULL) AS weight_pct_covered,
       count(DISTINCT symbol) AS n_symbols
FROM volatility_weighted GROUP BY date
