SELECT ticker, year, month, monthly_volume,
       round(100 * share + sign(share) * 1e-9, 2) + 0.0 AS volume_share_pct
FROM (
    SELECT *, monthly_volume / nullif(sum(monthly_volume) OVER (PARTITION BY month), 0) AS share
    FROM monthly WHERE year = 2025
)
ORDER BY month, volume_share_pct DESC NULLS LAST, ticker
