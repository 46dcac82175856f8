SELECT selection_id, ticker, date,
       round(close + sign(close) * 1e-9, 2) + 0.0 AS close,
       round(ma_7 + sign(ma_7) * 1e-9, 2) + 0.0 AS ma_7,
       round(ma_30 + sign(ma_30) * 1e-9, 2) + 0.0 AS ma_30,
       CASE signal WHEN 'BULLISH' THEN '🟢 ' WHEN 'BEARISH' THEN '🔴 ' ELSE '🟡 ' END || signal
           AS signal
FROM picked
QUALIFY date = max(date) OVER (PARTITION BY selection_id, ticker)
ORDER BY selection_id, ticker
