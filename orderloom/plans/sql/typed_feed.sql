-- From raw_feed, defines typed_feed: each row with its kind and its cleaned values.
blank_feed AS (
    SELECT COLUMNS('^(src_seq|sent_at)$'), nullif(COLUMNS(* EXCLUDE (src_seq, sent_at)), '') AS "\0" FROM raw_feed
),
month_spelling AS (
    SELECT month_no, unnest([month_no::VARCHAR, printf('%02d', month_no), spelt, spelt[:3]]) AS spelling
    FROM (SELECT month_no, upper(monthname(make_date(2000, month_no, 1))) AS spelt FROM range(1, 13) t(month_no))
),
date_shape(precedence, shape, rearranged) AS (
    VALUES (1, '(\d{4})-(\d\d?)-(\d\d?)', '\1 \2 \3'),
        (2, '(\d\d?)-(\d\d?)-(\d{4})', '\3 \1 \2'),
        (3, '(\d\d?)-([A-Z]+)-(\d{4})', '\3 \2 \1'),
        (4, '(\d\d?)-(\d\d?)-(\d{4})', '\3 \2 \1'),
        (5, '(\d\d?)-(\d\d?)-(\d\d)', '20\3 \1 \2'),
        (6, '(\d\d?)-([A-Z]{3})-(\d\d)', '20\3 \2 \1'),
        (7, '(\d\d?)-(\d\d?)-(\d\d)', '20\3 \2 \1'),
        (8, '(\d{4})(\d\d)(\d\d)', '\1 \2 \3'),
        (9, '(\d\d)(\d\d)(\d{4})', '\3 \1 \2'),
        (10, '(\d\d)([A-Z]{3})(\d{4})', '\3 \2 \1'),
        (11, '(\d\d)(\d\d)(\d{4})', '\3 \2 \1')
),
date_text AS (
    SELECT raw_text, upper(regexp_replace(trim(raw_text, ' '), '[^0-9A-Za-z]+', '-', 'g')) AS unified
    FROM (SELECT order_date AS raw_text FROM blank_feed UNION SELECT invoice_date FROM blank_feed)
),
date_attempt AS (
    SELECT raw_text, precedence, string_split(regexp_replace(unified, '^' || shape || '$', rearranged), ' ') AS ymd
    FROM date_text JOIN date_shape ON regexp_full_match(unified, shape)
),
date_reading AS (
    SELECT raw_text, arg_min(reading, precedence) AS reading, min(precedence) IN (2, 5, 9) AS is_month_first
    FROM (
        SELECT raw_text, precedence, try_cast(concat_ws('-', ymd[1], month_no, ymd[3]) AS DATE) AS reading
        FROM date_attempt JOIN month_spelling ON spelling = ymd[2]
        WHERE ymd[1] <> '0000'
    )
    WHERE reading IS NOT NULL
    GROUP BY raw_text
),
typed_feed AS MATERIALIZED (
    SELECT f.*,
        CASE
            WHEN order_ref IS NULL THEN 'ignored'
            WHEN NOT contains(order_ref, '-') THEN 'header'
            WHEN invoice_reference IS NULL THEN 'uninvoiced'
            ELSE 'invoiced'
        END AS kind,
        coalesce(contains(order_ref, '-'), false) AS is_line,
        regexp_extract_all(order_ref, '[^-]+')[1] AS parent_ref,
        try_cast(regexp_extract(order_ref, '- *(\d{1,9}) *$', 1) AS INTEGER) AS line_number,
        nullif(trim(supplier_name, ' '), '') AS name,
        nullif(replace(supp_address, ' -,', ''), '') AS address,
        regexp_extract_all(replace(supp_contact_number, ' ', ''), '[^,.\\]+')[1] AS contact_number_1,
        regexp_extract_all(replace(supp_contact_number, ' ', ''), '[^,.\\]+')[2] AS contact_number_2,
        supp_contact_name AS contact_person,
        supp_email AS email_address,
        ordered.reading AS ordered_on,
        invoiced.reading AS invoiced_on,
        try_cast(try_cast(concat('0', regexp_replace(order_total_amount, '\D', '', 'g')) AS BIGINT) AS DECIMAL(18, 2))
            AS total,
        try_cast(try_cast(concat('0', regexp_replace(order_line_amount, '\D', '', 'g')) AS BIGINT) AS DECIMAL(18, 2))
            AS amount,
        try_cast(try_cast(concat('0', regexp_replace(invoice_amount, '\D', '', 'g')) AS BIGINT) AS DECIMAL(18, 2))
            AS billed
    FROM blank_feed f
    LEFT JOIN date_reading ordered ON ordered.raw_text = f.order_date
    LEFT JOIN date_reading invoiced ON invoiced.raw_text = f.invoice_date
),
header AS (FROM typed_feed WHERE kind = 'header'),
first_header AS (FROM header QUALIFY src_seq = min(src_seq) OVER (PARTITION BY order_ref)),
feed_line AS (
    SELECT *,
        CASE
            WHEN parent_ref IS NULL OR line_number IS NULL OR order_description IS NULL OR amount IS NULL THEN src_seq
            WHEN kind = 'uninvoiced' THEN min(src_seq) OVER (PARTITION BY parent_ref, line_number, order_description,
                amount)
            ELSE min(src_seq) OVER (PARTITION BY parent_ref, line_number, order_description, amount, invoice_reference)
        END AS first_seq
    FROM typed_feed WHERE is_line
)
