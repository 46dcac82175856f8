SELECT ticker, date, (row_number() OVER w)::INT AS version, message_id, open, high, low, close,
       volume, sent_at AS valid_from, lead(sent_at) OVER w AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT * FROM valid_messages
    QUALIFY (open, high, low, close, volume) IS DISTINCT FROM lag((open, high, low, close, volume))
            OVER (PARTITION BY ticker, date ORDER BY sent_at, message_id)
)
WINDOW w AS (PARTITION BY ticker, date ORDER BY sent_at, message_id)
