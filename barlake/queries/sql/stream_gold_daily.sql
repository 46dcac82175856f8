SELECT ticker, date, open, high, low, close, volume, daily_return, ma_7, ma_30, volatility_7,
       volatility_30
FROM all_daily
WHERE source = 'merged'
