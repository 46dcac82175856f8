SELECT 'bronze_bars' AS source, * FROM bronze_bars
UNION ALL BY NAME SELECT 'bar_feed' AS source, * FROM bar_feed
UNION ALL BY NAME SELECT 'imported_bars' AS source, * EXCLUDE (path_ticker) FROM imported
