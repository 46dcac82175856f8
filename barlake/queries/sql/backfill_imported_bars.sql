SELECT ticker, date, r.open, r.high, r.low, r.close, r.volume, daily_return,
       CASE WHEN bars.close IS NULL THEN 'import' ELSE 'bronze' END AS origin
FROM returns AS r LEFT JOIN bars USING (ticker, date)
WHERE source = 'backfilled'
