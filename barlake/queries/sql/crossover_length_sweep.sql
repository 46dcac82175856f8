WITH averages AS (
    SELECT ticker, date, daily_return, n,
           avg(close) OVER (PARTITION BY ticker, n ORDER BY date ROWS n - 1 PRECEDING) AS average
    FROM (SELECT *, unnest([5, 7, 10, 20, 30, 50, 100, 200]) AS n FROM silver)
),
positions AS (
    SELECT f.n AS fast, s.n AS slow, ticker, f.daily_return,
           lag(f.average - s.average) OVER w > 1e-9 AS held,
           lag(f.average - s.average, 2) OVER w > 1e-9 AS held_before
    FROM averages AS f JOIN averages AS s USING (ticker, date)
    WHERE f.n < 30 AND s.n >= 30
    WINDOW w AS (PARTITION BY f.n, s.n, ticker ORDER BY date)
),
backtests AS (
    SELECT fast, slow, ticker, count(*) FILTER (held) AS n_held,
           count(*) FILTER (held AND held_before IS NOT TRUE) AS n_trades,
           product(if(held AND abs(daily_return) <= 0.5, 1 + daily_return, 1)) AS growth
    FROM positions GROUP BY ALL
)
SELECT fast, slow, count(*) AS n_tickers, sum(n_trades)::BIGINT AS n_trades,
       sum(n_held)::BIGINT AS n_held, avg(growth) AS mean_growth, median(growth) AS median_growth
FROM backtests
GROUP BY fast, slow
