-- The tables on which the other statements build. DuckDB evaluates only those that are used.
WITH
frames AS (
    SELECT *, list_transform(headers, lambda levels: lower(levels[1])) AS names,
           coalesce(error_text, CASE WHEN index_name IN ('Date', 'Price', 'date') THEN NULL
                                     ELSE 'no date column' END) AS error
    FROM provider_frames
),
shaped AS (
    SELECT frame_id, ticker, strftime(bar.bar_date, '%Y-%m-%d') AS date,
           bar.cells[list_position(names, 'open')] AS open,
           bar.cells[list_position(names, 'high')] AS high,
           bar.cells[list_position(names, 'low')] AS low,
           bar.cells[list_position(names, 'close')] AS close,
           try_cast(trunc(bar.cells[list_position(names, 'volume')]) AS BIGINT) AS volume,
           year(bar.bar_date)::INT AS year, month(bar.bar_date)::INT AS month
    FROM (SELECT frame_id, ticker, names, unnest(bars) AS bar FROM frames WHERE error IS NULL)
    WHERE bar.bar_date >= DATE '2022-01-01' AND bar.bar_date < DATE '2026-01-08'
),
answers AS (
    SELECT frame_id, ticker, error FROM frames
    WHERE ticker <> '' AND ticker IN (SELECT ticker FROM ticker_list)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, frame_id DESC) = 1
),
fetched AS (SELECT * EXCLUDE (frame_id) FROM shaped SEMI JOIN answers USING (frame_id)),
statuses AS (
    SELECT ticker,
           CASE WHEN error IS NOT NULL THEN 'error' WHEN n > 0 THEN 'ok' ELSE 'empty' END AS status,
           coalesce(n, 0) AS n_rows, error
    FROM (SELECT DISTINCT ticker FROM ticker_list WHERE ticker <> '')
    LEFT JOIN answers USING (ticker)
    LEFT JOIN (SELECT ticker, count(*) AS n FROM fetched GROUP BY ticker) USING (ticker)
),
new_bronze AS (
    SELECT * FROM fetched
    UNION ALL BY NAME SELECT * FROM bronze_bars ANTI JOIN fetched USING (ticker)
),
imported_numbers AS (
    SELECT file_path, ticker, date, remark,
           CASE WHEN regexp_full_match(trim(COLUMNS('^(open|high|low|close|volume)$'), ' '),
                                       '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(COLUMNS('^(open|high|low|close|volume)$') AS DOUBLE))
                THEN try_cast(COLUMNS('^(open|high|low|close|volume)$') AS DOUBLE) END AS '\1'
    FROM imported_bars
),
imported AS (
    SELECT * REPLACE (try_cast(trunc(volume) AS BIGINT) AS volume),
           nullif(list_filter(string_split(file_path, '/')[:-2],
                              lambda part: starts_with(part, 'ticker='))[1][8:], '') AS path_ticker
    FROM imported_numbers
),
-- Raw rows of every source, with the parsed day and the reason why each is rejected, if any.
judged AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001'
                THEN try_cast(date AS DATE) END AS day,
           CASE WHEN day IS NULL THEN 'bad_date'
                WHEN (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close))
                     IS NOT TRUE THEN 'bad_price'
                WHEN volume IS NULL THEN 'no_volume' END AS reason
    FROM (
        SELECT 'stored' AS source, * FROM bronze_bars
        UNION ALL BY NAME SELECT 'ingested' AS source, * FROM new_bronze
        UNION ALL BY NAME SELECT 'feed' AS source, * FROM bar_feed
        UNION ALL BY NAME
        SELECT 'imported' AS source, * REPLACE (coalesce(ticker, path_ticker) AS ticker)
        FROM imported WHERE ends_with(file_path, '.parquet')
    )
),
cleaned AS NOT MATERIALIZED (
    SELECT source, ticker, day AS date, open, high, low, close, volume
    FROM judged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY source, ticker, day
                               ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC) = 1
),
bars AS (SELECT * EXCLUDE (source) FROM cleaned WHERE source = 'stored'),
messages AS (
    SELECT message_id, sent_at, ticker, date, day, open, high, low, close, volume,
           CASE WHEN ticker <> '' THEN coalesce(reason, 'landed') ELSE 'no_ticker' END AS outcome,
           count(*) AS n_deliveries
    FROM judged WHERE source = 'feed'
    GROUP BY ALL
),
valid_messages AS (
    SELECT ticker, day AS date, open, high, low, close, volume, message_id, sent_at
    FROM messages WHERE outcome = 'landed'
),
current_bars AS (
    SELECT * FROM valid_messages
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY sent_at DESC, message_id DESC) = 1
),
-- Five sets of bars: as stored, after ingestion, from the feed alone, stored with the feed laid
-- over them, and stored with the imports filled in.
histories AS NOT MATERIALIZED (
    SELECT * FROM cleaned WHERE source IN ('stored', 'ingested')
    UNION ALL SELECT 'feed', * EXCLUDE (message_id, sent_at) FROM current_bars
    UNION ALL SELECT 'merged', * EXCLUDE (message_id, sent_at) FROM current_bars
    UNION ALL SELECT 'merged', * FROM bars ANTI JOIN current_bars USING (ticker, date)
    UNION ALL SELECT 'backfilled', * FROM bars
    UNION ALL SELECT 'backfilled', * EXCLUDE (source) FROM cleaned ANTI JOIN bars USING (ticker, date)
              WHERE source = 'imported' AND ticker <> ''
),
returns AS NOT MATERIALIZED (
    SELECT *, year(date)::INT AS year, month(date)::INT AS month,
           (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS daily_return,
           high - low AS price_range, (dayofweek(date) + 1)::INT AS day_of_week,
           TIMESTAMP '2026-01-02 00:00:00' AS ingestion_timestamp
    FROM histories
    WINDOW w AS (PARTITION BY source, ticker ORDER BY date)
),
all_daily AS NOT MATERIALIZED (
    SELECT *, avg(close) OVER short AS ma_7, avg(close) OVER long AS ma_30,
           stddev_samp(daily_return) OVER short AS volatility_7,
           stddev_samp(daily_return) OVER long AS volatility_30,
           CASE WHEN ma_7 - ma_30 > 1e-9 THEN 'BULLISH' WHEN ma_7 - ma_30 < -1e-9 THEN 'BEARISH'
                ELSE 'NEUTRAL' END AS signal
    FROM returns
    WINDOW short AS (PARTITION BY source, ticker ORDER BY date ROWS 6 PRECEDING),
           long AS (PARTITION BY source, ticker ORDER BY date ROWS 29 PRECEDING)
),
all_monthly AS NOT MATERIALIZED (
    SELECT source, ticker, year, month, arg_min(open, date) AS monthly_open,
           max(high) AS monthly_high, min(low) AS monthly_low, arg_max(close, date) AS monthly_close,
           sum(volume)::BIGINT AS monthly_volume, avg(daily_return) AS avg_daily_return,
           stddev_samp(daily_return) AS monthly_volatility, count(*) AS trading_days,
           (monthly_close - monthly_open) / nullif(monthly_open, 0) AS monthly_return
    FROM returns
    GROUP BY source, ticker, year, month
),
silver AS (SELECT * EXCLUDE (source) FROM returns WHERE source = 'stored'),
daily AS (SELECT * EXCLUDE (source) FROM all_daily WHERE source = 'stored'),
monthly AS (SELECT * EXCLUDE (source) FROM all_monthly WHERE source = 'stored'),
usable AS (SELECT * FROM silver WHERE daily_return BETWEEN -0.5 AND 0.5),
picks AS (
    SELECT selection_id, unnest(list_distinct(tickers)) AS ticker,
           coalesce(start_date, DATE '-infinity') AS start_date,
           coalesce(end_date, DATE 'infinity') AS end_date
    FROM dashboard_selections
),
picked AS (
    SELECT * FROM picks JOIN daily USING (ticker) WHERE date BETWEEN start_date AND end_date
)
