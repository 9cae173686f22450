titled_supplier AS (
    SELECT supplier_id, name, regexp_extract_all(name, '[\pL\pN]+|[^\pL\pN]') AS words,
        concat(array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN words], '')) AS supplier_name
    FROM po_supplier
)
