SELECT ticker, year, count(*) AS n_returns,
       CASE WHEN min(market) < max(market) THEN regr_slope(daily_return, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(daily_return, market) END AS alpha,
       CASE WHEN min(market) < max(market) AND min(daily_return) < max(daily_return)
            THEN corr(daily_return, market) END AS correlation
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY date) AS market FROM usable)
GROUP BY ticker, year
HAVING count(*) >= 60
