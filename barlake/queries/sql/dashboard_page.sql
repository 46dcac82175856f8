WITH places AS (
    SELECT selection_id, unnest(listed) AS ticker, unnest(range(len(listed)))::INT + 1 AS position,
           if(list_contains(listed, chart_ticker), chart_ticker, listed[1]) AS charted
    FROM (
        SELECT *, list_filter(tickers, lambda name, i: name IS NOT NULL
                                                       AND list_position(tickers, name) = i) AS listed
        FROM dashboard_selections
    )
), cards AS (
    SELECT selection_id, ticker, signal, row_number() OVER w AS n_bars,
           [close, coalesce(close - lag(close) OVER w, 0), 100 * daily_return] AS numbers
    FROM picked
    WINDOW w AS (PARTITION BY selection_id, ticker ORDER BY date)
    QUALIFY lead(date) OVER w IS NULL
), grids AS (
    SELECT DISTINCT selection_id, ticker,
           count(DISTINCT 12 * year + month) OVER (PARTITION BY selection_id) AS n_cells
    FROM picks JOIN monthly USING (ticker) WHERE monthly_return IS NOT NULL
)
SELECT selection_id, position, ticker, '$' || texts[1] AS value_label,
       coalesce(texts[2] || ' (' || texts[3] || '%)', 'N/A') AS delta_label,
       CASE signal WHEN 'BULLISH' THEN '🟢 ' WHEN 'BEARISH' THEN '🔴 ' ELSE '🟡 ' END || signal
           AS signal,
       if(ticker = charted, n_bars, 0) AS n_candles, n_bars AS n_returns, n_bars AS n_volatility,
       coalesce(n_cells, 0) AS n_cells
FROM (
    SELECT *, list_transform(numbers,
                  lambda x: if(x < 0, '-', '') || printf('%.2f', abs(x) + 1e-9)) AS texts
    FROM cards
)
JOIN places USING (selection_id, ticker)
LEFT JOIN grids USING (selection_id, ticker)
ORDER BY selection_id, position
