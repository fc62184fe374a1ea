-- uses: rolling_moments
-- C and V of the rolling frame, with covariance, variance and beta.
SELECT symbol, date, n,
       c / nullif(n - 1, 0) AS rolling_covariance,
       v / nullif(n - 1, 0) AS rolling_market_variance,
       CASE WHEN v = 0 THEN 0.0 ELSE c / v END AS rolling_beta
FROM (SELECT symbol, date, n,
             sum_ms - sum_m * sum_s / n AS c,
             sum_mm - sum_m * sum_m / n AS v
      FROM rolling_moments)
