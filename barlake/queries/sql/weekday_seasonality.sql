SELECT ticker, day_of_week, count(*) AS n_bars, avg(daily_return) AS mean_return,
       count(*) FILTER (daily_return > 0) / nullif(count(daily_return), 0) AS up_share,
       avg(price_range) AS mean_range, avg(volume) AS mean_volume
FROM silver
GROUP BY ticker, day_of_week
