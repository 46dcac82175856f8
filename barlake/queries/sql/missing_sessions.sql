WITH sessions AS (
    SELECT DISTINCT exchange_id, date FROM exchange_calendar WHERE is_open AND date IS NOT NULL
), steps AS (
    SELECT ticker, exchange_id, date AS last_date,
           lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_date
    FROM bars
    LEFT JOIN (
        SELECT ticker, arg_max(exchange_id, listing_id) AS exchange_id
        FROM ticker_exchanges WHERE exchange_id IS NOT NULL GROUP BY ticker
    ) USING (ticker)
    WHERE date >= DATE '2022-01-01' AND date < DATE '2026-01-02'
)
SELECT steps.*, count(*) AS n_missing, min(date) AS first_missing, max(date) AS last_missing
FROM steps JOIN sessions USING (exchange_id)
WHERE date > last_date AND date < coalesce(next_date, DATE '2026-01-02')
GROUP BY ALL
UNION ALL
SELECT *, NULL, NULL, NULL FROM steps ANTI JOIN sessions USING (exchange_id) WHERE next_date IS NULL
