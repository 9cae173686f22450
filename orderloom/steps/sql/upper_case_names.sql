SELECT supplier_id, name, upper(name) AS shown FROM po_supplier
