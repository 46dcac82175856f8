SELECT ticker, coalesce(status, 'unlisted') AS status, count(*) OVER (PARTITION BY ticker) AS n_bars,
       date, close, daily_return, ma_7, ma_30, volatility_30, monthly_return
FROM all_daily
JOIN all_monthly USING (source, ticker, year, month)
LEFT JOIN statuses USING (ticker)
WHERE source = 'ingested'
QUALIFY date = max(date) OVER (PARTITION BY ticker)
