WITH fed AS (
    SELECT ticker, date, close FROM valid_messages WHERE sent_at < TIMESTAMP '2026-01-08'
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY sent_at DESC, message_id DESC) = 1
), stored AS (
    SELECT * FROM fed
    UNION ALL SELECT ticker, date, close FROM bars ANTI JOIN fed USING (ticker, date)
), ratios AS (
    SELECT ticker, date, new.close / stored.close AS ratio
    FROM stored JOIN cleaned AS new USING (ticker, date) SEMI JOIN fetched USING (ticker)
    WHERE source = 'ingested' AND new.close > 0 AND stored.close > 0
), levels AS (
    SELECT ticker, date, list_sort([lag(ratio) OVER w, ratio, lead(ratio, 1, 1) OVER w])[2] AS level
    FROM ratios WINDOW w AS (PARTITION BY ticker ORDER BY date)
    QUALIFY row_number() OVER w > 1
)
SELECT ticker, date AS last_date, lead(date) OVER w AS ex_date,
       level / lead(level, 1, 1) OVER w AS factor,
       CASE WHEN factor < 0.85 OR factor > 1.15 THEN 'split' WHEN factor < 1 THEN 'dividend'
            ELSE 'other' END AS kind
FROM levels WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY abs(factor - 1) > 0.001 + 1e-9
