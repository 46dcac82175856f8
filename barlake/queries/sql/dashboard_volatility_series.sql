SELECT selection_id, ticker, date, volatility_30
FROM picked
ORDER BY selection_id, date, ticker
