SELECT ticker, count(*) AS n_bars, count(*) FILTER (held) AS n_held,
       count(*) FILTER (held AND held_before IS NOT TRUE) AS n_trades,
       coalesce(product(growth) FILTER (held), 1) AS strategy_growth,
       product(growth) AS hold_growth
FROM (
    SELECT ticker, lag(signal) OVER w = 'BULLISH' AS held,
           lag(signal, 2) OVER w = 'BULLISH' AS held_before,
           if(abs(daily_return) <= 0.5, 1 + daily_return, 1) AS growth
    FROM daily
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
GROUP BY ticker
