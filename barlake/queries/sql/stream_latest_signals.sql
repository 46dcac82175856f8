SELECT ticker, date, close, coalesce(close - lag(close) OVER w, 0) AS delta, daily_return, ma_7,
       ma_30, signal
FROM all_daily
WHERE source = 'feed'
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY lead(date) OVER w IS NULL
