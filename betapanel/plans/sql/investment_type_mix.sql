-- uses: risk_reward
SELECT date, investment_type, count(*) AS n, avg(total_return_pct) AS mean_return_pct
FROM risk_reward GROUP BY date, investment_type
