-- The rules that a row can break by itself, and the feed lines that match a stored line.
checked_value AS (
    SELECT src_seq, 'supplier' AS stage, unnest([
        {'label': 'name', 'text': name, 'most': 200, 'if_null': 'missing'},
        ('address', address, 500, 'missing'),
        ('contact_number_1', contact_number_1, 200, 'missing'),
        ('contact_number_2', contact_number_2, 200, NULL),
        ('contact_person', contact_person, 50, 'missing'),
        ('email_address', email_address, 100, 'missing')
    ]) AS checked
    FROM header
    UNION ALL
    SELECT src_seq, 'order', unnest([
        {'label': 'order_ref', 'text': order_ref, 'most': 12, 'if_null': 'missing'},
        ('order_description', order_description, 250, 'missing'),
        ('order_status', order_status, 50, 'missing'),
        ('order_date', ordered_on::VARCHAR, NULL, 'invalid'),
        ('order_total_amount', total::VARCHAR, NULL, 'invalid')
    ])
    FROM header
    UNION ALL
    SELECT src_seq, 'line', unnest([
        {'label': 'order_description', 'text': order_description, 'most': 200, 'if_null': 'missing'},
        ('order_status', order_status, 10, 'missing'),
        ('order_line_amount', amount::VARCHAR, NULL, 'invalid')
    ])
    FROM typed_feed WHERE is_line
    UNION ALL
    SELECT src_seq, 'line', unnest([
        {'label': 'invoice_reference', 'text': invoice_reference, 'most': 20, 'if_null': 'missing'},
        ('invoice_status', invoice_status, 10, 'missing'),
        ('invoice_hold_reason', invoice_hold_reason, 100, NULL),
        ('invoice_description', invoice_description, 200, NULL),
        ('invoice_date', invoiced_on::VARCHAR, NULL, 'invalid'),
        ('invoice_amount', billed::VARCHAR, NULL, 'invalid')
    ])
    FROM typed_feed WHERE kind = 'invoiced'
),
row_problem AS (
    SELECT src_seq, stage, checked.label AS column_name,
        CASE WHEN checked.text IS NULL THEN checked.if_null
            WHEN strlen(checked.text) > checked.most THEN 'too_long' END AS problem
    FROM checked_value WHERE problem IS NOT NULL
),
old_identity AS (
    SELECT order_ref AS parent_ref, order_line_number AS line_number, order_line_description AS order_description,
        order_line_amount AS amount, invoice_reference, invoice_id
    FROM old_line JOIN old_order USING (order_id)
    LEFT JOIN old_invoice_line USING (order_line_id) LEFT JOIN old_invoice USING (invoice_id)
),
stored_feed_line AS (
    SELECT src_seq FROM typed_feed SEMI JOIN old_identity USING (parent_ref, line_number, order_description, amount)
    WHERE kind = 'uninvoiced'
    UNION ALL
    SELECT src_seq FROM typed_feed
    SEMI JOIN old_identity USING (parent_ref, line_number, order_description, amount, invoice_reference)
)
