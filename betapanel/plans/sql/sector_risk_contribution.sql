-- uses: volatility_weighted
SELECT date, sector_name, sum(weighted_impact) AS total_impact,
       sum(approx_weight_pct) FILTER (WHERE weighted_impact IS NOT NULL) AS total_weight_pct,
       count(*) AS members, avg(rolling_beta) AS mean_beta
FROM volatility_weighted WHERE sector_name IS NOT NULL
GROUP BY date, sector_name
