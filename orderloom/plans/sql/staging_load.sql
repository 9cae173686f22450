WITH record AS (
    SELECT src_seq, file_name, record_text || ',' AS closed, '("(?:[^"]|"")*"|[^",][^,]*|),' AS field
    FROM feed_file QUALIFY src_seq > min(src_seq) OVER (PARTITION BY file_name) AND record_text <> ''
),
split AS (
    SELECT src_seq, file_name, regexp_full_match(closed, '(?:' || field || '){17}') AS is_well_formed,
        [nullif(if(each LIKE '"%', replace(each[2:-2], '""', '"'), each), '') FOR each IN regexp_extract_all(closed,
            field, 1)] AS fields
    FROM record
),
judged AS (
    SELECT src_seq, file_name,
        CASE WHEN NOT is_well_formed THEN 'malformed'
            WHEN list_max([strlen(each) FOR each IN fields]) > 2000 THEN 'too_long' ELSE 'landed' END AS outcome,
        if(outcome = 'landed', fields, NULL) AS f
    FROM split
)
SELECT src_seq, file_name, outcome, f[1] AS order_ref, f[2] AS order_date, f[3] AS supplier_name,
    f[4] AS supp_contact_name,
    f[5] AS supp_address, f[6] AS supp_contact_number, f[7] AS supp_email, f[8] AS order_total_amount,
        f[9] AS order_description,
    f[10] AS order_status, f[11] AS order_line_amount, f[12] AS invoice_reference, f[13] AS invoice_date,
        f[14] AS invoice_status,
    f[15] AS invoice_hold_reason, f[16] AS invoice_amount, f[17] AS invoice_description
FROM judged
