-- uses: risk_reward, split_adjusted_bars
WITH prices AS (SELECT symbol, date, CASE WHEN adjusted_close > 0 THEN adjusted_close END AS price FROM split_adjusted_bars),
ahead AS (SELECT *, lead(date, 90) OVER bars AS next_date, lead(price, 90) OVER bars AS next_price
          FROM prices WINDOW bars AS (PARTITION BY symbol ORDER BY date)),
known AS (SELECT l.investment_type, 100 * (a.next_price - a.price) / a.price AS own,
                 100 * (e.price - s.price) / s.price AS market
          FROM (SELECT DISTINCT symbol, date, investment_type FROM risk_reward) l
          LEFT JOIN ahead a USING (symbol, date)
          LEFT JOIN prices s ON s.symbol = 'SPY' AND s.date = a.date
          LEFT JOIN prices e ON e.symbol = 'SPY' AND e.date = a.next_date)
SELECT investment_type, count(*) AS n_labels, count(own) AS n_known, avg(own) AS mean_return_pct,
       count(*) FILTER (WHERE own > 0) / nullif(count(own), 0) AS gain_share, avg(own - market) AS mean_excess_pct
FROM known GROUP BY investment_type
