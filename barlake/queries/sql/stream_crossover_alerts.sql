SELECT ticker, date, signal, close
FROM all_daily
WHERE source = 'merged' AND signal <> 'NEUTRAL'
QUALIFY signal <> lag(signal) OVER (PARTITION BY ticker ORDER BY date) AND date >= DATE '2026-01-01'
