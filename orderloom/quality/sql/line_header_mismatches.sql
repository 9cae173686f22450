WITH
-- include plans/sql/main_feed.sql
SELECT l.src_seq, parent_ref, h.src_seq AS header_seq,
    coalesce(l.name <> h.name, false) AS supplier_differs, coalesce(l.ordered_on <> h.ordered_on, false) AS date_differs
FROM feed_line l JOIN first_header h USING (parent_ref)
WHERE supplier_differs OR date_differs
