WITH falls AS (
    SELECT ticker, date, close, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak,
           close / peak - 1 AS drawdown
    FROM bars WHERE close > 0
),
troughs AS (
    SELECT ticker, deepest, min(date) FILTER (deepest < 0) AS trough_date,
           arg_min(peak, date) AS trough_peak
    FROM (SELECT *, min(drawdown) OVER (PARTITION BY ticker) AS deepest FROM falls)
    WHERE drawdown <= deepest + 1e-12
    GROUP BY ticker, deepest
)
SELECT ticker, deepest AS max_drawdown,
       max(date) FILTER (date < trough_date AND close = trough_peak) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND close >= trough_peak) AS recovery_date
FROM troughs JOIN falls USING (ticker)
GROUP BY ticker, deepest, trough_date
