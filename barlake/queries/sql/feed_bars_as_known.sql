SELECT * FROM valid_messages
WHERE sent_at <= TIMESTAMP '2026-01-08 00:00:00'
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY sent_at DESC, message_id DESC) = 1
