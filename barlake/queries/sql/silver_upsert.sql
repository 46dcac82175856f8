SELECT returns.* EXCLUDE (source, ingestion_timestamp),
       CASE WHEN current_bars.close IS NULL THEN 'kept' WHEN bars.close IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM returns
LEFT JOIN current_bars USING (ticker, date)
LEFT JOIN bars USING (ticker, date)
WHERE source = 'merged'
