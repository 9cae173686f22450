SELECT * FROM po_supplier ORDER BY name, supplier_id
