SELECT selection_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days,
       CASE WHEN min(a.daily_return) < max(a.daily_return)
                 AND min(b.daily_return) < max(b.daily_return)
            THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM picked AS a JOIN picked AS b USING (selection_id, date)
WHERE a.ticker < b.ticker AND abs(a.daily_return) <= 0.5 AND abs(b.daily_return) <= 0.5
GROUP BY selection_id, a.ticker, b.ticker
HAVING count(*) >= 5
