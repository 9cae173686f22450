WITH
-- include plans/sql/main_load.sql
SELECT name, address, contact_number_1, contact_number_2, contact_person, email_address, src_seq AS last_seq,
    count(*) OVER (PARTITION BY name) AS header_count
FROM header ANTI JOIN supplier_problem USING (src_seq)
QUALIFY src_seq = max(src_seq) OVER (PARTITION BY name)
