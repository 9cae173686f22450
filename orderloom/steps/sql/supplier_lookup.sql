WITH
-- include plans/sql/main_feed.sql
SELECT src_seq, name, if(count(supplier_id) = 1, min(supplier_id), NULL) AS supplier_id,
    count(supplier_id) AS match_count
FROM header LEFT JOIN po_supplier USING (name) GROUP BY src_seq, name
