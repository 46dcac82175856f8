WITH cells AS (
    SELECT selection_id, ticker, printf('%04d-%02d', year, month) AS period, monthly_return
    FROM picks JOIN monthly USING (ticker)
    WHERE monthly_return IS NOT NULL
)
SELECT selection_id, ticker, period, monthly_return
FROM (SELECT DISTINCT selection_id, ticker FROM cells)
JOIN (SELECT DISTINCT selection_id, period FROM cells) USING (selection_id)
LEFT JOIN cells USING (selection_id, ticker, period)
