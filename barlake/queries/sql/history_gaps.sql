SELECT ticker, last_date, next_date, count(*)::INT AS missing_weekdays
FROM (
    SELECT *, unnest(range(last_date + 1, coalesce(next_date, DATE '2026-01-02'), INTERVAL 1 DAY))
               AS missing
    FROM (
        SELECT ticker, date AS last_date,
               lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_date
        FROM bars WHERE date >= DATE '2022-01-01' AND date < DATE '2026-01-02'
    )
)
WHERE isodow(missing) <= 5
GROUP BY ticker, last_date, next_date
HAVING count(*) >= 3
