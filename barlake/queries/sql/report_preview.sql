SELECT * EXCLUDE (signal) FROM daily ORDER BY ticker, date LIMIT 10
