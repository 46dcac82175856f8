SELECT * EXCLUDE (source, avg_daily_return, monthly_volatility)
FROM all_monthly
WHERE source = 'feed'
