WITH latest AS (
    SELECT selection_id, ticker, date, close, daily_return,
           coalesce(close - lag(close) OVER w, 0) AS delta
    FROM picked
    WINDOW w AS (PARTITION BY selection_id, ticker ORDER BY date)
    QUALIFY lead(date) OVER w IS NULL
)
SELECT * EXCLUDE (texts), '$' || texts[1] AS value_label,
       coalesce(texts[2] || ' (' || texts[3] || '%)', 'N/A') AS delta_label
FROM (
    SELECT *, list_transform([close, delta, 100 * daily_return],
                  lambda x: if(x < 0, '-', '') || printf('%.2f', abs(x) + 1e-9)) AS texts
    FROM latest
)
