-- uses: forecast_model
-- 30 days after the last training date with a 95% interval (z = 1.959963984540054); s counts them in bars.
SELECT symbol, CAST(last_date + CAST(h AS INTEGER) AS DATE) AS date,
       last_value + s * mu AS forecast,
       last_value + s * mu - 1.959963984540054 * sigma * sqrt(s * (1 + coalesce(s / nullif(n_dates - 1, 0), 0.0))) AS lower_bound,
       last_value + s * mu + 1.959963984540054 * sigma * sqrt(s * (1 + coalesce(s / nullif(n_dates - 1, 0), 0.0))) AS upper_bound
FROM (SELECT *, h * coalesce(CAST(n_dates - 1 AS DOUBLE) / nullif(date_diff('day', first_date, last_date), 0), 1.0) AS s
      FROM forecast_model, (SELECT CAST(range AS DOUBLE) AS h FROM range(1, 31)))
