SELECT ticker, date, volume, median(volume::DOUBLE) OVER w AS usual_volume,
       volume / usual_volume AS volume_ratio, daily_return
FROM silver
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 30 AND usual_volume > 0 AND volume >= 3 * usual_volume
