SELECT layer, ticker, count(*) AS rows_before,
       count(*) FILTER (ticker IN (SELECT ticker FROM ticker_list)) AS rows_after
FROM (
    SELECT 'bronze' AS layer, ticker FROM bronze_bars
    UNION ALL SELECT unnest(['silver', 'gold_daily']), ticker FROM bars
    UNION ALL SELECT 'gold_monthly', ticker FROM monthly
)
GROUP BY layer, ticker
