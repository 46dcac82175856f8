WITH RECURSIVE steps AS (
    SELECT ticker, date, row_number() OVER w AS n, lag(close) OVER w AS previous,
           greatest(close - previous, 0) AS gain, greatest(previous - close, 0) AS loss,
           greatest(high - low, abs(high - previous), abs(low - previous)) AS true_range
    FROM bars
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
smoothed AS (
    SELECT ticker, 15::BIGINT AS n, avg(gain) AS up, avg(loss) AS down, avg(true_range) AS atr_14
    FROM steps WHERE steps.n BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14
    UNION ALL
    SELECT steps.ticker, steps.n, (13 * up + gain) / 14, (13 * down + loss) / 14,
           (13 * atr_14 + true_range) / 14
    FROM smoothed JOIN steps ON steps.ticker = smoothed.ticker AND steps.n = smoothed.n + 1
)
SELECT ticker, date, 100 * up / nullif(up + down, 0) AS rsi_14, atr_14
FROM steps LEFT JOIN smoothed USING (ticker, n)
