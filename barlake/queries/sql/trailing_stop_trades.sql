WITH RECURSIVE entries AS (
    SELECT ticker, date AS entry_date, close AS entry_close FROM daily
    QUALIFY close > 0 AND signal = 'BULLISH'
        AND lag(signal) OVER (PARTITION BY ticker ORDER BY date) <> 'BULLISH'
),
paths AS (
    SELECT ticker, entry_date, entry_close, date, close,
           max(close) OVER (PARTITION BY ticker, entry_date ORDER BY date) AS peak,
           date > entry_date AND close <= 1e-9 + 0.9 * peak AS stops
    FROM entries JOIN bars USING (ticker) WHERE date >= entry_date
),
-- How the trade would end for every signal; those that come while a position is open are skipped.
possible AS (
    SELECT ticker, entry_date, entry_close, min(date) FILTER (stops) AS exit_date,
           arg_min(close, date) FILTER (stops) AS exit_close,
           coalesce(arg_min(peak, date) FILTER (stops), max(peak)) AS peak_close
    FROM paths GROUP BY ticker, entry_date, entry_close
),
trades AS (
    SELECT * FROM possible QUALIFY entry_date = min(entry_date) OVER (PARTITION BY ticker)
    UNION ALL
    SELECT later.* FROM trades
    JOIN possible AS later ON later.ticker = trades.ticker AND later.entry_date > trades.exit_date
    QUALIFY later.entry_date = min(later.entry_date) OVER (PARTITION BY later.ticker)
)
SELECT * FROM trades
