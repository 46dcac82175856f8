SELECT file_path, coalesce(imported.ticker, path_ticker) AS ticker,
       CASE WHEN imported.ticker IS NOT NULL THEN 'file' WHEN path_ticker IS NOT NULL THEN 'path'
            ELSE 'none' END AS origin,
       count(*) AS n_rows
FROM imported
WHERE ends_with(file_path, '.parquet')
GROUP BY 1, 2, 3
