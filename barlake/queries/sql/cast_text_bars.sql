SELECT *, (date IS NOT NULL AND open + high + low + close + volume IS NOT NULL) AS is_complete
FROM (
    SELECT file_path, ticker,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001'
                THEN try_cast(date AS DATE) END AS date,
           open, high, low, close, volume
    FROM imported
)
