SELECT ticker, date AS latest_date, close AS latest_close
FROM bars
QUALIFY date = max(date) OVER (PARTITION BY ticker)
ORDER BY ticker
