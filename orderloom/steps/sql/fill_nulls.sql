SELECT supplier_id, contact_number_2, coalesce(contact_number_2, '-') AS shown FROM po_supplier
