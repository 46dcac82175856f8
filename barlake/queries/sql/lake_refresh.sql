SELECT layer, count(ticker) AS n_rows, count(DISTINCT ticker) AS n_tickers,
       coalesce(sum(n_bars), 0)::BIGINT AS n_bars, coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM (VALUES ('bronze'), ('silver'), ('gold_daily'), ('gold_monthly')) AS layers(layer)
LEFT JOIN (
    SELECT 'bronze' AS layer, ticker, 1 AS n_bars, volume FROM bronze_bars
    UNION ALL SELECT unnest(['silver', 'gold_daily']), ticker, 1, volume FROM bars
    UNION ALL SELECT 'gold_monthly', ticker, trading_days, monthly_volume FROM monthly
) USING (layer)
GROUP BY layer
