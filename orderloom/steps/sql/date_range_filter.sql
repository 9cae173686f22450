SELECT * FROM po_order WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2022-08-31'
