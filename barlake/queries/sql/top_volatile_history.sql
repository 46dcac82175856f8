SELECT as_of,
       (row_number() OVER (PARTITION BY as_of ORDER BY average DESC, ticker))::INT AS position,
       ticker, average AS avg_volatility_30d
FROM (
    SELECT as_of, ticker, round(avg(volatility_30) + 1e-11, 6) AS average
    FROM (SELECT last_day(DATE '2022-01-01' + to_months(n::INT)) AS as_of FROM range(48) AS t(n))
    JOIN daily ON date BETWEEN as_of - 30 AND as_of
    WHERE volatility_30 IS NOT NULL
    GROUP BY as_of, ticker
)
QUALIFY position <= 5
