WITH compared AS (
    SELECT ticker, date, old.close AS old_close, new.close AS new_close,
           old.open <> new.open OR old.high <> new.high OR old.low <> new.low
               OR old.close <> new.close OR old.volume <> new.volume AS changed
    FROM bars AS old
    FULL JOIN (SELECT * FROM cleaned WHERE source = 'ingested') AS new USING (ticker, date)
)
SELECT ticker,
       count(date) FILTER (old_close IS NULL) AS n_added,
       count(date) FILTER (new_close IS NULL) AS n_removed,
       count(date) FILTER (changed) AS n_changed,
       count(date) FILTER (NOT changed) AS n_same,
       min(date) FILTER (changed) AS first_changed,
       max(date) FILTER (changed) AS last_changed,
       median(new_close / old_close) FILTER (changed AND old_close <> 0) AS median_ratio
FROM statuses LEFT JOIN compared USING (ticker)
WHERE status = 'ok'
GROUP BY ticker
