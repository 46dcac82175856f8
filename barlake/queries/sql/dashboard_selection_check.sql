SELECT selection_id,
       CASE WHEN n_listed = 0 THEN 'rejected' WHEN count(date) = 0 THEN 'empty' ELSE 'ok' END
           AS status,
       n_listed, count(DISTINCT ticker) AS n_tickers, count(date) AS n_rows,
       min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT selection_id, coalesce(len(list_distinct(tickers)), 0) AS n_listed
    FROM dashboard_selections
)
LEFT JOIN picked USING (selection_id)
GROUP BY selection_id, n_listed
