WITH
-- include plans/sql/main_feed.sql
, looked_at AS (
    SELECT src_seq, 'order_total_amount' AS column_name, order_total_amount AS raw_text, total AS loaded_amount
    FROM header
    UNION ALL SELECT src_seq, 'order_line_amount', order_line_amount, amount FROM typed_feed WHERE is_line
    UNION ALL SELECT src_seq, 'invoice_amount', invoice_amount, billed FROM typed_feed WHERE kind = 'invoiced'
)
SELECT *,
    try_cast(regexp_extract(translate(raw_text, 'oIS, ', '015'), '^-?\d{1,16}(\.\d\d?)?$') AS DECIMAL(18, 2))
        AS likely_amount,
    (likely_amount::DECIMAL(19, 2) - loaded_amount)::DECIMAL(19, 2) AS difference
FROM looked_at WHERE regexp_matches(raw_text, '[^0-9, ]')
