SELECT supplier_id, count(*) AS order_count, if(count(*) > 99999, '#####', count(*)::VARCHAR) AS shown
FROM po_order GROUP BY supplier_id
