SELECT date, count(*) AS n_returns, avg(daily_return) AS market_return,
       stddev_samp(daily_return) AS dispersion,
       100 * product(1 + avg(daily_return)) OVER (ORDER BY date) AS index_level
FROM usable
GROUP BY date
