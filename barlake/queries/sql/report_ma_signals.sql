SELECT ticker, date,
       round(close + sign(close) * 1e-9, 2) + 0.0 AS close,
       round(ma_7 + sign(ma_7) * 1e-9, 2) + 0.0 AS ma_7,
       round(ma_30 + sign(ma_30) * 1e-9, 2) + 0.0 AS ma_30,
       signal
FROM daily
WHERE date >= DATE '2025-11-03'
ORDER BY ticker, date DESC
