SELECT ticker, round(avg(volatility_30) + 1e-11, 6) AS avg_volatility_30d
FROM daily
WHERE date >= DATE '2025-12-03'
GROUP BY ticker
ORDER BY avg_volatility_30d DESC NULLS LAST, ticker
LIMIT 5
