WITH RECURSIVE members AS (
    SELECT ticker, date, daily_return FROM usable WHERE year = 2025
    QUALIFY count(*) OVER (PARTITION BY ticker) >= 120
),
links AS (
    SELECT a.ticker, b.ticker AS other
    FROM members AS a JOIN members AS b ON a.date = b.date AND a.ticker <> b.ticker
    GROUP BY a.ticker, b.ticker
    HAVING count(*) >= 120 AND corr(a.daily_return, b.daily_return) >= 0.85
       AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
),
reachable AS (
    SELECT DISTINCT ticker, ticker AS other FROM members
    UNION
    SELECT reachable.ticker, links.other FROM reachable JOIN links ON links.ticker = reachable.other
)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.ticker = reachable.ticker) AS n_links
FROM reachable
GROUP BY ticker
