SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars, close,
       sum(volume)::BIGINT AS volume
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
    FROM bars
)
GROUP BY ticker, close, run
HAVING count(*) >= 5
