SELECT * EXCLUDE (day, n_deliveries) FROM messages
