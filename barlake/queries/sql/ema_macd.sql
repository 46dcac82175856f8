WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM bars
),
lines AS (
    SELECT ticker, date, n, close AS ema_12, close AS ema_26, 0::DOUBLE AS macd,
           0::DOUBLE AS macd_signal
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT bar.ticker, bar.date, bar.n, ema_12 + (close - ema_12) * 2 / 13 AS quick,
           ema_26 + (close - ema_26) * 2 / 27 AS steady, quick - steady,
           macd_signal + (quick - steady - macd_signal) * 2 / 10
    FROM lines JOIN numbered AS bar ON bar.ticker = lines.ticker AND bar.n = lines.n + 1
)
SELECT * EXCLUDE (n) FROM lines
