SELECT order_id, order_ref, try_cast(regexp_extract(order_ref[3:], '^\d{1,18}$') AS BIGINT) AS shown FROM po_order
