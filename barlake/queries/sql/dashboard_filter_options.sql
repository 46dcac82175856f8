SELECT ticker, row_number() OVER (ORDER BY ticker) AS position, position <= 3 AS is_default,
       min(min(date)) OVER () AS min_date, max(max(date)) OVER () AS max_date
FROM bars
GROUP BY ticker
