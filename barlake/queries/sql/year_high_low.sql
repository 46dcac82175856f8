SELECT ticker, date, max(high) OVER span AS high_52w, min(low) OVER span AS low_52w,
       coalesce(high > max(high) OVER earlier, false) AS is_new_high,
       coalesce(low < min(low) OVER earlier, false) AS is_new_low
FROM bars
WINDOW span AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 364 DAY PRECEDING),
       earlier AS (PARTITION BY ticker ORDER BY date
                   RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
