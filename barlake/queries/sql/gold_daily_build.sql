SELECT * EXCLUDE (signal) FROM daily
