SELECT *, (sum(n_up - n_down) OVER (ORDER BY date))::BIGINT AS advance_decline
FROM (
    SELECT date, count(*) AS n_tickers, count(*) FILTER (daily_return > 0) AS n_up,
           count(*) FILTER (daily_return < 0) AS n_down,
           count(*) FILTER (signal = 'BULLISH') AS n_bullish,
           count(*) FILTER (signal = 'BEARISH') AS n_bearish
    FROM daily GROUP BY date
)
