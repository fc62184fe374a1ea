-- uses: market_regime
SELECT regime, min(date) AS start_date, max(date) AS end_date, count(*) AS n_dates, avg(sentiment_spread) AS mean_spread,
       count(*) FILTER (WHERE tech_bubble_ratio > 1.2) AS concentrated_dates
FROM (SELECT *, row_number() OVER (ORDER BY date) - row_number() OVER (PARTITION BY regime ORDER BY date) AS run
      FROM (SELECT *, CASE sign(sentiment_spread) WHEN 1 THEN 'offensive' WHEN -1 THEN 'defensive' ELSE 'neutral' END AS regime
            FROM market_regime WHERE sentiment_spread IS NOT NULL))
GROUP BY regime, run
