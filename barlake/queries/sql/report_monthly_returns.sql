SELECT ticker, year, month,
       round(100 * monthly_return + sign(monthly_return) * 1e-9, 2) + 0.0 AS monthly_return_pct,
       trading_days
FROM monthly
WHERE year = 2025
ORDER BY ticker, month
