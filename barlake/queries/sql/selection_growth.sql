SELECT selection_id, date, count(*) AS n_tickers, avg(daily_return) AS portfolio_return,
       100 * product(1 + avg(daily_return)) OVER (PARTITION BY selection_id ORDER BY date)
           AS portfolio_value
FROM picked
WHERE abs(daily_return) <= 0.5
GROUP BY selection_id, date
