WITH
-- include plans/sql/main_load.sql
SELECT src_seq, parent_ref AS order_ref, line_number AS order_line_number, order_description AS order_line_description,
    amount AS order_line_amount, invoice_reference
FROM typed_feed ANTI JOIN stored_feed_line USING (src_seq) WHERE kind = 'invoiced'
