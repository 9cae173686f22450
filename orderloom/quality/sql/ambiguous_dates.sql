WITH
-- include plans/sql/main_feed.sql
, looked_at AS (
    SELECT src_seq, 'order_date' AS column_name, order_date AS raw_text FROM header
    UNION ALL SELECT src_seq, 'invoice_date', invoice_date FROM typed_feed WHERE kind = 'invoiced'
)
SELECT src_seq, column_name, raw_text, reading AS loaded_date,
    try_cast(strftime(reading, '%Y-%d-%m') AS DATE) AS day_first_date, (day_first_date - reading)::INTEGER AS days_apart
FROM looked_at JOIN date_reading USING (raw_text)
WHERE is_month_first AND day_first_date <> reading
