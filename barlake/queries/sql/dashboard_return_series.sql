SELECT selection_id, ticker, date, daily_return
FROM picked
ORDER BY selection_id, date, ticker
