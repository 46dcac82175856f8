SELECT message_id, ticker, date, old.close AS stored_close, new.close AS new_close,
       (new.close - old.close) / nullif(old.close, 0) AS close_change,
       new.volume - old.volume AS volume_change
FROM valid_messages AS new JOIN bars AS old USING (ticker, date)
WHERE (new.open, new.high, new.low, new.close, new.volume)
   <> (old.open, old.high, old.low, old.close, old.volume)
