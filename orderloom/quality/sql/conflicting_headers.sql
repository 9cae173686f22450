WITH
-- include plans/sql/main_feed.sql
SELECT h.src_seq, order_ref, f.src_seq AS first_seq,
    concat_ws(',',
        if(h.name IS DISTINCT FROM f.name, 'supplier_name', NULL),
        if(h.ordered_on IS DISTINCT FROM f.ordered_on, 'order_date', NULL),
        if(h.total IS DISTINCT FROM f.total, 'order_total_amount', NULL),
        if(h.order_description IS DISTINCT FROM f.order_description, 'order_description', NULL),
        if(h.order_status IS DISTINCT FROM f.order_status, 'order_status', NULL)
    ) AS changed_columns
FROM header h JOIN first_header f USING (order_ref)
WHERE changed_columns <> ''
