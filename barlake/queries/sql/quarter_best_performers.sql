SELECT year, quarter,
       (row_number() OVER (PARTITION BY year, quarter
                           ORDER BY quarter_return DESC, ticker))::INT AS position,
       ticker, quarter_return, trading_days
FROM (
    SELECT ticker, year, 'Q' || quarter(date) AS quarter, count(*) AS trading_days,
           (arg_max(close, date) - arg_min(open, date)) / arg_min(open, date) AS quarter_return
    FROM silver
    GROUP BY ALL
    HAVING arg_min(open, date) > 0
)
QUALIFY position <= 5
