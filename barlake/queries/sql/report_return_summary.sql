SELECT ticker,
       round(100 * mean + sign(mean) * 1e-11, 4) + 0.0 AS avg_daily_return_pct,
       round(100 * best + sign(best) * 1e-9, 2) + 0.0 AS best_day_pct,
       round(100 * worst + sign(worst) * 1e-9, 2) + 0.0 AS worst_day_pct
FROM (
    SELECT ticker, avg(daily_return) AS mean, max(daily_return) AS best, min(daily_return) AS worst
    FROM silver WHERE year = 2025 GROUP BY ticker
)
ORDER BY avg_daily_return_pct DESC NULLS LAST, ticker
