SELECT src_seq, order_date,
    if(order_date LIKE '0000%', NULL, try_cast(regexp_extract(order_date, '^\d{4}-\d\d-\d\d$') AS DATE)) AS iso_date
FROM po_feed
