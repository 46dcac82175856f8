SELECT ticker, count(*) AS n_bars,
       count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS n_bad_price,
       count(*) FILTER (high < low) AS n_inverted,
       count(*) FILTER (open < low OR close < low OR open > high OR close > high) AS n_outside,
       count(*) FILTER (volume <= 0) AS n_no_volume,
       count(*) FILTER (abs(daily_return) > 0.5) AS n_jumps,
       count(*) FILTER (n_versions > 1) AS n_disputed
FROM silver
JOIN (
    SELECT ticker, day AS date, count(DISTINCT (open, high, low, close, volume)) AS n_versions
    FROM judged WHERE source = 'stored' AND reason IS NULL GROUP BY ticker, day
) USING (ticker, date)
GROUP BY ticker
