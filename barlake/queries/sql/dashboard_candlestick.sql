SELECT selection_id, ticker, date, open, high, low, close, ma_7, ma_30
FROM picked
SEMI JOIN (
    SELECT selection_id,
           if(list_contains(tickers, chart_ticker), chart_ticker,
              list_filter(tickers, lambda name: name IS NOT NULL)[1]) AS ticker
    FROM dashboard_selections
) USING (selection_id, ticker)
ORDER BY selection_id, date
