SELECT * FROM (
    SELECT ticker, date, signal, close, ma_7, ma_30,
           (lead(close, 7) OVER w - close) / nullif(close, 0) AS forward_7,
           (lead(close, 30) OVER w - close) / nullif(close, 0) AS forward_30
    FROM daily
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
WHERE signal <> 'NEUTRAL'
QUALIFY signal <> lag(signal) OVER (PARTITION BY ticker ORDER BY date)
