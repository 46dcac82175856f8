SELECT ticker, quarter, round(100 * total + sign(total) * 1e-9, 2) + 0.0 AS quarterly_return_pct
FROM (
    SELECT ticker, 'Q' || ((month + 2) // 3) AS quarter, sum(monthly_return) AS total
    FROM monthly WHERE year = 2025 GROUP BY ALL
)
ORDER BY quarterly_return_pct DESC NULLS LAST, ticker, quarter
