SELECT ticker, date, open, high, low, close, volume, coalesce(judged.reason, 'duplicate') AS reason
FROM judged
WHERE source = 'stored'
QUALIFY judged.reason IS NOT NULL
     OR row_number() OVER (PARTITION BY ticker, date, judged.reason
                           ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC) > 1
