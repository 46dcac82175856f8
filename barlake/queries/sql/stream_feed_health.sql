SELECT date_trunc('hour', sent_at) AS hour_start, sum(n_deliveries)::BIGINT AS n_deliveries,
       count(*) AS n_messages, count(*) FILTER (outcome <> 'landed') AS n_invalid,
       count(*) FILTER (outcome = 'landed' AND day < sent_at::DATE) AS n_backdated,
       count(DISTINCT ticker) FILTER (outcome = 'landed') AS n_tickers
FROM messages
GROUP BY hour_start
