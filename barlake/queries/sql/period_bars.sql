SELECT *, (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS close_change
FROM (
    SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start, arg_min(open, date) AS open,
           max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
           sum(volume)::BIGINT AS volume, count(*) AS trading_days
    FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM bars)
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY ticker, grain ORDER BY period_start)
