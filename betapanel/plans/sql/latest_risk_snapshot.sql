-- uses: risk_reward
SELECT r.* FROM risk_reward r
WHERE r.date = (SELECT max(x.date) FROM risk_reward x WHERE x.symbol = r.symbol)
