WITH RECURSIVE passes AS (
    SELECT ticker, date, daily_return, 0 AS removed_in, false AS is_removed
    FROM silver WHERE daily_return IS NOT NULL
    UNION ALL
    SELECT * FROM (
        SELECT ticker, date, daily_return, removed_in + 1,
               min(daily_return) OVER w < max(daily_return) OVER w
               AND abs(daily_return - avg(daily_return) OVER w)
                   > 5 * stddev_samp(daily_return) OVER w AS is_outlier
        FROM passes WHERE NOT is_removed
        WINDOW w AS (PARTITION BY ticker)
    )
    QUALIFY bool_or(is_outlier) OVER (PARTITION BY ticker)
)
SELECT ticker, date, daily_return, removed_in FROM passes WHERE is_removed
