-- uses: training_window
-- Random walk with drift fitted on each symbol's per-date mean beta.
SELECT symbol, sum(rows) AS n_points, min(date) AS first_date, max(date) AS last_date, count(*) AS n_dates,
       arg_max(value, date) AS last_value, coalesce(avg(diff), 0.0) AS mu,
       coalesce(stddev_samp(diff), 0.0) AS sigma
FROM (SELECT *, value - lag(value) OVER (PARTITION BY symbol ORDER BY date) AS diff
      FROM (SELECT symbol, date, count(*) AS rows, avg(rolling_beta) AS value
            FROM training_window GROUP BY symbol, date))
GROUP BY symbol
HAVING sum(rows) >= 3
