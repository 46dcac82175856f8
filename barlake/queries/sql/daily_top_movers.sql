SELECT date, board,
       (row_number() OVER (PARTITION BY date, board ORDER BY score DESC, ticker))::INT AS position,
       ticker, close, daily_return, volume
FROM (
    SELECT *, 'gainers' AS board, daily_return AS score FROM silver WHERE daily_return > 0
    UNION ALL SELECT *, 'losers', -daily_return FROM silver WHERE daily_return < 0
    UNION ALL SELECT *, 'active', volume FROM silver
)
QUALIFY position <= 5
