WITH
-- include plans/sql/main_feed.sql
, compared AS (
    SELECT supplier_id,
        unnest(['address', 'contact_number_1', 'contact_number_2', 'contact_person', 'email_address']) AS column_name,
        unnest([s.address, s.contact_number_1, s.contact_number_2, s.contact_person, s.email_address]) AS old_value,
        unnest([h.address, h.contact_number_1, h.contact_number_2, h.contact_person, h.email_address]) AS new_value
    FROM po_supplier s JOIN (FROM header QUALIFY src_seq = max(src_seq) OVER (PARTITION BY name)) h USING (name)
)
FROM compared WHERE old_value IS DISTINCT FROM new_value
