PIVOT (SELECT ticker, month, monthly_return FROM monthly
       WHERE year = 2025 AND monthly_return IS NOT NULL)
ON month IN (1 AS p2025_01, 2 AS p2025_02, 3 AS p2025_03, 4 AS p2025_04, 5 AS p2025_05,
             6 AS p2025_06, 7 AS p2025_07, 8 AS p2025_08, 9 AS p2025_09, 10 AS p2025_10,
             11 AS p2025_11, 12 AS p2025_12)
USING max(monthly_return)
ORDER BY ticker
