WITH
-- include plans/sql/unchecked_feed.sql
SELECT sent_at::DATE AS sent_date, count(*) AS row_count, count(*) FILTER (kind = 'header') AS header_count,
    count(*) FILTER (is_line) AS line_count,
    count(*) FILTER (kind = 'header' AND ordered_on IS NULL OR kind = 'invoiced' AND invoiced_on IS NULL)
        AS unreadable_dates,
    count(*) FILTER (kind <> 'ignored'
        AND NOT regexp_full_match(concat(if(is_line, order_line_amount, order_total_amount)), '[0-9,]+'))
            AS dirty_amounts
FROM typed_feed WHERE sent_at IS NOT NULL GROUP BY ALL
