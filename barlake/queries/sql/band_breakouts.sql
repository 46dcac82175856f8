SELECT ticker, date, close, avg(close) OVER w AS ma_30, 2 * stddev_samp(close) OVER w AS band_width,
       if(close > ma_30, 'above', 'below') AS side
FROM bars
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
QUALIFY count(*) OVER w = 30 AND abs(close - ma_30) > band_width + 1e-9
