WITH entrants AS (
    SELECT year, month, ticker, monthly_return, round(sum(monthly_return) OVER w, 9) AS score
    FROM monthly WHERE monthly_return IS NOT NULL
    WINDOW w AS (PARTITION BY ticker ORDER BY 12 * year + month
                 RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 3
)
SELECT year, month, decile::INT AS decile, count(*) AS n_tickers,
       median(monthly_return) AS median_return
FROM (
    SELECT *, 1 + 10 * (row_number() OVER (PARTITION BY year, month ORDER BY score, ticker) - 1)
                  // count(*) OVER (PARTITION BY year, month) AS decile
    FROM entrants
)
GROUP BY ALL
