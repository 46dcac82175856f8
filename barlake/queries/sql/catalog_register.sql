SELECT table_name, ticker, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year,
       sum(volume)::BIGINT AS total_volume
FROM (
    SELECT 'gold_daily_enriched' AS table_name, ticker, year, volume FROM silver
    UNION ALL SELECT 'gold_monthly_aggregates', ticker, year, monthly_volume FROM monthly
)
GROUP BY table_name, ticker
